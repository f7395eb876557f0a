SELECT report_id, line_no, reg_number, date FROM filled
