WITH months AS (
    SELECT DISTINCT report_id, CAST(strptime(substr(report_id, 1, 7) || '_01', '%Y_%m_%d') AS DATE) AS m FROM records
),
cal AS (
    SELECT report_id, CAST(unnest(generate_series(m, last_day(m), INTERVAL 1 DAY)) AS DATE) AS day FROM months
)
SELECT report_id, day FROM cal
WHERE NOT EXISTS (SELECT 1 FROM dated d WHERE d.report_id = cal.report_id AND d.day_first = cal.day)
