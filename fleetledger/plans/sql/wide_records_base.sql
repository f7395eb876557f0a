-- Shared steps of 15-column reports: the first cell is the line, and a day
-- line's date is its whole text after the marker, trimmed.
WITH wlines AS (
    SELECT DISTINCT report_id, line_no, a AS line FROM wide_lines
),
wmarkers AS (
    SELECT report_id, line_no, line,
           nullif(regexp_replace(
               CASE WHEN starts_with(line, 'Nr rej. ') THEN replace(line, 'Nr rej. ', '') ELSE line END,
               '^(Data|Razem)[^\n]*', ''), '') AS reg0,
           CASE WHEN starts_with(line, 'Data')
                THEN nullif(regexp_replace(replace(line, 'Data', ''),
                     '^[\t\n\x0B\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')
           END AS date0
    FROM wlines
    WHERE line IS NOT NULL
      AND (contains(line, 'Nr rej') OR contains(line, 'Data ') OR contains(line, 'Razem'))
),
wfilled AS (
    SELECT report_id, line_no, line, date0,
           last_value(reg0 IGNORE NULLS) OVER w AS reg_number,
           last_value(date0 IGNORE NULLS) OVER w AS date
    FROM wmarkers
    WINDOW w AS (PARTITION BY report_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
wkept AS (
    SELECT report_id, line_no, line, reg_number, date,
           replace(string_split(line, ' ')[2], ',', '.') AS mpal_t,
           replace(string_split(line, ' ')[7], ',', '.') AS stops_t
    FROM wfilled
    WHERE starts_with(line, 'Razem') AND len(string_split(line, ' ')) >= 7
      AND reg_number IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_id, string_split(line, ' ')[2:] ORDER BY line_no) = 1
),
wrecords AS (
    SELECT report_id, line_no, line, reg_number, date,
           CAST(mpal_t AS DECIMAL(38, 12)) AS mpal, CAST(stops_t AS BIGINT) AS stops
    FROM wkept
    WHERE report_id NOT IN (
        SELECT report_id FROM wkept
        WHERE NOT regexp_full_match(mpal_t, '[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(stops_t, '[0-9]+'))
),
wparsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN coalesce(
                    CAST(try_strptime('20' || date[7:8] || '-' || date[1:2] || '-' || date[4:5], '%Y-%m-%d') AS DATE),
                    CAST(try_strptime('20' || date[7:8] || '-' || date[4:5] || '-' || date[1:2], '%Y-%m-%d') AS DATE),
                    CASE WHEN CAST(date[1:2] AS INTEGER) > 31
                         THEN CAST(try_strptime('20' || date[1:2] || '-' || date[4:5] || '-' || date[7:8], '%Y-%m-%d') AS DATE) END)
                WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
           END AS day
    FROM wrecords
)
