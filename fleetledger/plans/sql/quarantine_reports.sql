SELECT report_id, line_no, line, reason FROM checked WHERE reason IS NOT NULL
