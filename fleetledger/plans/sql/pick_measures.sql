SELECT report_id, line_no, p[2] AS mpal_text, p[7] AS stops_text
FROM (SELECT report_id, line_no, string_split(line, ' ') AS p FROM lines WHERE starts_with(line, 'Razem'))
