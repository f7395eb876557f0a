SELECT date, any_value(month_first) AS month_first, any_value(day_first) AS day_first,
       count(*) AS n_records, count(DISTINCT report_id) AS n_reports
FROM dated
WHERE month_first IS NOT NULL AND day_first IS NOT NULL AND month_first <> day_first
GROUP BY date
