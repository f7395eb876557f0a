SELECT report_id, line_no, date0 AS date FROM markers
