SELECT report_id, line_no, nullif(regexp_extract(trim(replace(line, 'Data', '')), '\d{2}-\d{2}-\d{2}'), '') AS token
FROM markers
