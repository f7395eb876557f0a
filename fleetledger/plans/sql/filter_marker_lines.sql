SELECT report_id, line_no, line FROM markers
