WITH ok AS (
    SELECT * FROM parsed WHERE report_id NOT IN (SELECT report_id FROM parsed WHERE day IS NULL)
),
sums AS (SELECT report_id, day, reg_number, CAST(sum(stops) AS BIGINT) AS stops FROM ok GROUP BY ALL)
SELECT a.report_id, a.day, b.reg_number, coalesce(s.stops, 0) AS stops
FROM (SELECT DISTINCT report_id, day FROM ok) a
JOIN (SELECT DISTINCT report_id, reg_number FROM ok) b USING (report_id)
LEFT JOIN sums s ON s.report_id = a.report_id AND s.day = a.day AND s.reg_number = b.reg_number
