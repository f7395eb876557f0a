SELECT report_id, line_no, reg_number, date, tokens, copies FROM kept
