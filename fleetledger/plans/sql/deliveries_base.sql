-- Deliveries with the rules of the report records, each taken alone: content,
-- outcome, records and the delivery in force.
WITH d_lines AS (
    SELECT delivery_id, line_no, line FROM delivery_lines
),
d_content AS (
    SELECT delivery_id, list(coalesce('+' || line, '-') ORDER BY line_no) AS content FROM d_lines GROUP BY delivery_id
),
d_told AS (
    SELECT d.*, c.content,
           last_value(c.content IGNORE NULLS) OVER (
               PARTITION BY report_id ORDER BY arrived_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM deliveries d LEFT JOIN d_content c USING (delivery_id)
),
d_markers AS (
    SELECT delivery_id, line_no, line,
           nullif(regexp_replace(
               CASE WHEN starts_with(line, 'Nr rej. ') THEN replace(line, 'Nr rej. ', '') ELSE line END,
               '^(Data|Razem)[^\n]*', ''), '') AS reg0,
           CASE WHEN starts_with(line, 'Data')
                THEN nullif(regexp_extract(replace(line, 'Data', ''), '\d{2}-\d{2}-\d{2}'), '') END AS date0
    FROM d_lines
    WHERE contains(line, 'Nr rej') OR contains(line, 'Data ') OR contains(line, 'Razem')
),
d_filled AS (
    SELECT delivery_id, line_no, line, string_split(line, ' ') AS pieces,
           last_value(reg0 IGNORE NULLS) OVER w AS reg_number, last_value(date0 IGNORE NULLS) OVER w AS date
    FROM d_markers
    WINDOW w AS (PARTITION BY delivery_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
d_kept AS (
    SELECT *, replace(pieces[2], ',', '.') AS mpal_t, replace(pieces[7], ',', '.') AS stops_t
    FROM d_filled
    WHERE starts_with(line, 'Razem') AND len(pieces) >= 7 AND reg_number IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id, pieces[2:] ORDER BY line_no) = 1
),
d_failed AS (
    SELECT DISTINCT delivery_id FROM d_kept
    WHERE NOT regexp_full_match(mpal_t, '[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(stops_t, '[0-9]+')
),
d_outcomes AS (
    SELECT delivery_id, report_id, arrived_at,
           CASE WHEN content IS NULL THEN 'empty' WHEN content = before THEN 'unchanged'
                WHEN delivery_id IN (SELECT delivery_id FROM d_failed) THEN 'failed' ELSE 'processed' END AS status
    FROM d_told
),
d_in_force AS (
    SELECT * FROM d_outcomes WHERE status = 'processed'
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY arrived_at DESC, delivery_id DESC) = 1
),
d_records AS (
    SELECT o.report_id, k.delivery_id, line_no, line, reg_number, date,
           CAST(mpal_t AS DECIMAL(38, 12)) AS mpal, CAST(stops_t AS BIGINT) AS stops,
           CASE WHEN pieces[-1] = 'PLN' AND regexp_full_match(pieces[-2], '[0-9]+(,[0-9]+)?')
                THEN CAST(replace(pieces[-2], ',', '.') AS DECIMAL(38, 12)) END AS amount
    FROM d_kept k JOIN d_outcomes o USING (delivery_id) WHERE status = 'processed'
),
d_texts AS (
    SELECT DISTINCT report_id, date, CAST(try_strptime('20' || date[7:8] || date[4:5] || date[1:2], '%Y%m%d') AS DATE) AS dmy,
           CAST(try_strptime('20' || date[7:8] || date[1:2] || date[4:5], '%Y%m%d') AS DATE) AS mdy,
           CAST(try_strptime('20' || date[1:2] || date[4:5] || date[7:8], '%Y%m%d') AS DATE) AS ymd
    FROM d_records WHERE delivery_id IN (SELECT delivery_id FROM d_in_force)
),
d_votes AS (
    SELECT report_id, count(*) FILTER (strftime(dmy, '%Y_%m') = report_id[1:7]) AS n1,
           count(*) FILTER (strftime(mdy, '%Y_%m') = report_id[1:7]) AS n2, count(*) FILTER (strftime(ymd, '%Y_%m') = report_id[1:7]) AS n3
    FROM d_texts GROUP BY report_id
),
d_order AS (
    SELECT report_id, greatest(n1, n2, n3) AS n_votes,
           CASE WHEN n1 > greatest(n2, n3) THEN 'dmy' WHEN n2 > greatest(n1, n3) THEN 'mdy' WHEN n3 > greatest(n1, n2) THEN 'ymd' END AS date_order
    FROM d_votes
),
delivered AS (
    SELECT DISTINCT delivery_id, trim(replace(line, 'Nr rej. ', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS plate
    FROM delivery_lines WHERE starts_with(line, 'Nr rej. ')
),
plates AS (SELECT plate, count(*) AS n FROM delivered WHERE plate <> '' GROUP BY plate),
d_misprints AS (
    SELECT a.plate AS misprint, b.plate AS plate, a.n AS n_misprint, b.n AS n_plate
    FROM plates a JOIN plates b ON a.n < b.n AND abs(length(a.plate) - length(b.plate)) <= 1
    WHERE len(list_filter(range(1, greatest(length(a.plate), length(b.plate)) + 1), lambda i:
              substr(a.plate, 1, i - 1) = substr(b.plate, 1, i - 1)
              AND substr(a.plate, CASE WHEN length(a.plate) < length(b.plate) THEN i ELSE i + 1 END)
                = substr(b.plate, CASE WHEN length(b.plate) < length(a.plate) THEN i ELSE i + 1 END))) > 0
      AND NOT EXISTS (SELECT 1 FROM delivered x JOIN delivered y USING (delivery_id) WHERE x.plate = a.plate AND y.plate = b.plate)
)
