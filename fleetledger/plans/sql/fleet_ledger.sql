WITH l_marks AS (
    SELECT delivery_id, line_no, line, regexp_matches(line, '^Strona [0-9]') AS opens,
           count(*) FILTER (regexp_matches(line, '^Strona [0-9]')) OVER (PARTITION BY delivery_id ORDER BY line_no) AS page
    FROM delivery_lines
    WHERE regexp_matches(line, '^Strona [0-9]') OR contains(line, 'Nr rej') OR contains(line, 'Data ') OR contains(line, 'Razem')
),
l_pages AS (
    SELECT delivery_id, page, list(line ORDER BY line_no) AS texts, list(line_no ORDER BY line_no) AS numbers
    FROM l_marks WHERE NOT opens GROUP BY ALL
),
l_reprints AS (
    SELECT n.delivery_id, unnest(n.numbers[1:coalesce(list_max(list_filter(range(1, least(len(n.texts), len(o.texts)) + 1),
               lambda k: n.texts[1:k] = o.texts[len(o.texts) - k + 1:])), 0)]) AS line_no
    FROM l_pages n JOIN l_pages o ON o.delivery_id = n.delivery_id AND o.page = n.page - 1
),
l_filled AS (
    SELECT delivery_id, line_no, line, string_split(line, ' ') AS pieces,
           last_value(CASE WHEN starts_with(line, 'Nr rej. ') THEN nullif(replace(line, 'Nr rej. ', ''), '') END IGNORE NULLS) OVER w AS reg_number,
           last_value(date0 IGNORE NULLS) OVER w AS date
    FROM d_markers
    WINDOW w AS (PARTITION BY delivery_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
l_kept AS (
    SELECT *, replace(pieces[2], ',', '.') AS mpal_t, replace(pieces[7], ',', '.') AS stops_t
    FROM l_filled ANTI JOIN l_reprints USING (delivery_id, line_no)
    WHERE starts_with(line, 'Razem') AND len(pieces) >= 7 AND reg_number IS NOT NULL AND date IS NOT NULL
),
l_read AS (
    SELECT f.report_id, trim(reg_number, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS plate, mpal_t, stops_t, pieces,
           CAST(try_strptime('20' || CASE date_order WHEN 'dmy' THEN date[7:8] || date[4:5] || date[1:2] WHEN 'mdy' THEN date[7:8] || date[1:2] || date[4:5]
                             WHEN 'ymd' THEN date[1:2] || date[4:5] || date[7:8] END, '%Y%m%d') AS DATE) AS day
    FROM l_kept k JOIN d_in_force f USING (delivery_id) LEFT JOIN d_order USING (report_id)
    WHERE delivery_id NOT IN (
        SELECT delivery_id FROM l_kept WHERE NOT regexp_full_match(mpal_t, '[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(stops_t, '[0-9]+'))
)
SELECT coalesce(m.plate, r.plate) AS vehicle, day, count(DISTINCT report_id) AS n_reports, count(*) AS n_totals,
       CAST(sum(CAST(mpal_t AS DECIMAL(38, 12))) AS DOUBLE) AS mpal, CAST(sum(CAST(stops_t AS BIGINT)) AS BIGINT) AS stops,
       CAST(sum(CASE WHEN pieces[-1] = 'PLN' AND regexp_full_match(pieces[-2], '[0-9]+(,[0-9]+)?')
                     THEN CAST(replace(pieces[-2], ',', '.') AS DECIMAL(38, 12)) END) AS DOUBLE) AS amount
FROM l_read r
LEFT JOIN (SELECT misprint, plate FROM d_misprints QUALIFY row_number() OVER (PARTITION BY misprint ORDER BY n_plate DESC, plate) = 1) m ON m.misprint = r.plate
GROUP BY ALL
