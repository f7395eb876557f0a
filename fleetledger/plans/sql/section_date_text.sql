SELECT report_id, line_no, date0 AS date
FROM (SELECT report_id, line_no,
             CASE WHEN starts_with(a, 'Data')
                  THEN nullif(regexp_replace(replace(a, 'Data', ''),
                       '^[\t\n\x0B\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS date0
      FROM wide_lines
      WHERE a IS NOT NULL AND (contains(a, 'Nr rej') OR contains(a, 'Data ') OR contains(a, 'Razem')))
