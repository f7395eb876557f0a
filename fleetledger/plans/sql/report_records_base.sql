-- Shared steps: distinct lines, marker lines, forward fill, placed totals,
-- keep-first on the token list, measure checks and withheld reports.
WITH lines AS (
    SELECT DISTINCT report_id, line_no, line FROM report_lines
),
markers AS (
    SELECT report_id, line_no, line,
           nullif(regexp_replace(
               CASE WHEN starts_with(line, 'Nr rej. ') THEN replace(line, 'Nr rej. ', '') ELSE line END,
               '^(Data|Razem)[^\n]*', ''), '') AS reg0,
           CASE WHEN starts_with(line, 'Data')
                THEN nullif(regexp_extract(replace(line, 'Data', ''), '\d{2}-\d{2}-\d{2}'), '')
           END AS date0
    FROM lines
    WHERE line IS NOT NULL
      AND (contains(line, 'Nr rej') OR contains(line, 'Data ') OR contains(line, 'Razem'))
),
filled AS (
    SELECT report_id, line_no, line, reg0, date0,
           last_value(reg0 IGNORE NULLS) OVER w AS reg_number,
           last_value(date0 IGNORE NULLS) OVER w AS date
    FROM markers
    WINDOW w AS (PARTITION BY report_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
placed AS (
    SELECT report_id, line_no, line, reg_number, date,
           string_split(line, ' ') AS pieces
    FROM filled
    WHERE starts_with(line, 'Razem') AND len(string_split(line, ' ')) >= 7
      AND reg_number IS NOT NULL AND date IS NOT NULL
),
kept AS (
    SELECT report_id, line_no, line, reg_number, date,
           pieces[2:] AS tokens,
           count(*) OVER (PARTITION BY report_id, pieces[2:]) AS copies,
           replace(pieces[2], ',', '.') AS mpal_t,
           replace(pieces[7], ',', '.') AS stops_t
    FROM placed
    QUALIFY row_number() OVER (PARTITION BY report_id, pieces[2:] ORDER BY line_no) = 1
),
checked AS (
    SELECT *,
           CASE WHEN NOT regexp_full_match(mpal_t, '[0-9]+(\.[0-9]+)?') THEN 'mpal'
                WHEN NOT regexp_full_match(stops_t, '[0-9]+') THEN 'stops' END AS reason
    FROM kept
),
withheld AS (
    SELECT DISTINCT report_id FROM checked WHERE reason IS NOT NULL
),
records AS (
    SELECT report_id, line_no, line, reg_number, date,
           CAST(mpal_t AS DECIMAL(38, 12)) AS mpal,
           CAST(stops_t AS BIGINT) AS stops
    FROM checked
    WHERE reason IS NULL AND report_id NOT IN (SELECT report_id FROM withheld)
),
daily AS (
    SELECT report_id, reg_number, date, sum(mpal) AS mpal, CAST(sum(stops) AS BIGINT) AS stops,
           count(*) AS n_totals
    FROM records GROUP BY ALL
)
,
dated AS (
    SELECT r.*,
           CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime('20' || date[7:8] || '-' || date[1:2] || '-' || date[4:5], '%Y-%m-%d') AS DATE) END AS month_first,
           CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime('20' || date[7:8] || '-' || date[4:5] || '-' || date[1:2], '%Y-%m-%d') AS DATE) END AS day_first,
           CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND CAST(date[1:2] AS INTEGER) > 31
                THEN CAST(try_strptime('20' || date[1:2] || '-' || date[4:5] || '-' || date[7:8], '%Y-%m-%d') AS DATE) END AS year_first,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS iso_day
    FROM records r
),
parsed AS (
    SELECT *, coalesce(month_first, day_first, year_first, iso_day) AS day FROM dated
)
,
strict_filled AS (
    SELECT report_id, line_no, line,
           last_value(CASE WHEN starts_with(line, 'Nr rej. ') THEN nullif(replace(line, 'Nr rej. ', ''), '') END IGNORE NULLS) OVER w AS reg_number,
           last_value(date0 IGNORE NULLS) OVER w AS date
    FROM markers
    WINDOW w AS (PARTITION BY report_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
strict_kept AS (
    SELECT report_id, line_no, line, reg_number, date,
           replace(string_split(line, ' ')[2], ',', '.') AS mpal_t,
           replace(string_split(line, ' ')[7], ',', '.') AS stops_t
    FROM strict_filled
    WHERE starts_with(line, 'Razem') AND len(string_split(line, ' ')) >= 7
      AND reg_number IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_id, string_split(line, ' ')[2:] ORDER BY line_no) = 1
),
strict_records AS (
    SELECT report_id, line_no, line, reg_number, date,
           CAST(CAST(mpal_t AS DECIMAL(38, 12)) AS DOUBLE) AS mpal, CAST(stops_t AS BIGINT) AS stops
    FROM strict_kept
    WHERE report_id NOT IN (
        SELECT report_id FROM strict_kept
        WHERE NOT regexp_full_match(mpal_t, '[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(stops_t, '[0-9]+'))
),
vd_kept AS (
    SELECT report_id, line_no, line, reg_number, date,
           replace(pieces[2], ',', '.') AS mpal_t,
           replace(pieces[7], ',', '.') AS stops_t
    FROM placed
    QUALIFY row_number() OVER (PARTITION BY report_id, reg_number, date, pieces[2:] ORDER BY line_no) = 1
),
vd_records AS (
    SELECT report_id, line_no, line, reg_number, date,
           CAST(CAST(mpal_t AS DECIMAL(38, 12)) AS DOUBLE) AS mpal, CAST(stops_t AS BIGINT) AS stops
    FROM vd_kept
    WHERE report_id NOT IN (
        SELECT report_id FROM vd_kept
        WHERE NOT regexp_full_match(mpal_t, '[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(stops_t, '[0-9]+'))
),
arrivals AS (
    SELECT file_id, file_name, size_bytes, arrived_at,
           CASE WHEN ends_with(file_name, '.csv')
                THEN regexp_replace(regexp_replace(file_name, '^_+', ''), '\.csv$', '') END AS report_id,
           CASE WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
                WHEN size_bytes = 0 OR regexp_replace(regexp_replace(file_name, '^_+', ''), '\.csv$', '')
                     NOT IN (SELECT DISTINCT report_id FROM report_lines) THEN 'empty'
                WHEN regexp_replace(regexp_replace(file_name, '^_+', ''), '\.csv$', '') IN (SELECT report_id FROM withheld) THEN 'failed'
                ELSE 'processed' END AS status
    FROM report_files
)
