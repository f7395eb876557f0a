SELECT report_id, line_no,
       CASE WHEN starts_with(line, 'Nr rej. ') THEN replace(line, 'Nr rej. ', '') ELSE line END AS stripped
FROM lines WHERE line IS NOT NULL
