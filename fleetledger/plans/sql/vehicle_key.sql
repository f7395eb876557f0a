SELECT report_id, line_no, reg0 AS reg_number FROM markers
