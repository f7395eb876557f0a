WITH s AS (
    SELECT report_id, reg_number, CAST(sum(mpal) AS DOUBLE) AS mpal, CAST(sum(stops) AS DOUBLE) AS stops
    FROM records GROUP BY ALL
),
grid_m AS (
    SELECT a.report_id, a.date, b.reg_number
    FROM (SELECT DISTINCT report_id, date FROM records) a
    JOIN (SELECT DISTINCT report_id, reg_number FROM records) b USING (report_id)
),
grid_c AS (
    SELECT a.report_id, a.reg_number, b.date
    FROM (SELECT DISTINCT report_id, reg_number FROM records) a
    JOIN (SELECT DISTINCT report_id, date FROM records) b USING (report_id)
),
ok AS (
    SELECT * FROM parsed WHERE report_id NOT IN (SELECT report_id FROM parsed WHERE day IS NULL)
),
stop_sums AS (SELECT report_id, day, reg_number, sum(stops) AS stops FROM ok GROUP BY ALL),
lists AS (
    SELECT report_id, reg_number, date, list(CAST(mpal AS DOUBLE) ORDER BY line_no) AS l FROM records GROUP BY ALL
)
SELECT report_id, 'mpal_stop' AS sheet, reg_number, CAST(NULL AS VARCHAR) AS date, 1 AS slot, mpal AS value FROM s
UNION ALL
SELECT report_id, 'mpal_stop', reg_number, NULL, 2, stops FROM s
UNION ALL
SELECT g.report_id, 'mpal', g.reg_number, g.date, 0, CAST(coalesce(d.mpal, 0) AS DOUBLE)
FROM grid_m g LEFT JOIN daily d USING (report_id, reg_number, date)
UNION ALL
SELECT report_id, 'mpal-perday', reg_number, date, CAST(i AS INTEGER), l[i]
FROM (SELECT *, unnest(range(1, len(l) + 1)) AS i FROM lists)
UNION ALL
SELECT a.report_id, 'stops', b.reg_number, strftime(a.day, '%Y-%m-%d'), 0, CAST(coalesce(t.stops, 0) AS DOUBLE)
FROM (SELECT DISTINCT report_id, day FROM ok) a
JOIN (SELECT DISTINCT report_id, reg_number FROM ok) b USING (report_id)
LEFT JOIN stop_sums t ON t.report_id = a.report_id AND t.day = a.day AND t.reg_number = b.reg_number
UNION ALL
SELECT g.report_id, 'del_rec', g.reg_number, g.date, 0, CAST(coalesce(d.n_totals, 0) AS DOUBLE)
FROM grid_c g LEFT JOIN daily d USING (report_id, reg_number, date)
