SELECT report_id, line_no, line, reg_number, date, mpal, stops FROM vd_records
