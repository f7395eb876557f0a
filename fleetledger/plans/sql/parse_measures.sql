WITH t AS (
    SELECT report_id, line_no, replace(p[2], ',', '.') AS m, replace(p[7], ',', '.') AS s
    FROM (SELECT report_id, line_no, string_split(line, ' ') AS p FROM lines WHERE starts_with(line, 'Razem'))
    WHERE p[2] IS NOT NULL AND p[7] IS NOT NULL
)
SELECT report_id, line_no,
       CASE WHEN regexp_full_match(m, '[0-9]+(\.[0-9]+)?') THEN CAST(CAST(m AS DECIMAL(38, 12)) AS DOUBLE) END AS mpal,
       CASE WHEN regexp_full_match(s, '[0-9]+') THEN CAST(s AS BIGINT) END AS stops,
       regexp_full_match(m, '[0-9]+(\.[0-9]+)?') AND regexp_full_match(s, '[0-9]+') AS ok
FROM t
