WITH ok AS (
    SELECT * FROM parsed WHERE report_id NOT IN (SELECT report_id FROM parsed WHERE day IS NULL)
),
sums AS (SELECT report_id, day, reg_number, CAST(sum(stops) AS BIGINT) AS stops FROM ok GROUP BY ALL),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-09-01', DATE '2024-10-01', INTERVAL 1 DAY) t(d))
SELECT v.report_id, v.reg_number, c.day, coalesce(s.stops, 0) AS stops
FROM (SELECT DISTINCT report_id, reg_number FROM ok) v
CROSS JOIN cal c
LEFT JOIN sums s ON s.report_id = v.report_id AND s.reg_number = v.reg_number AND s.day = c.day
