SELECT report_id, page_no, line_pos, line FROM page_lines
