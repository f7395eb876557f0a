SELECT reg_number, CAST(date_trunc('month', day_first) AS DATE) AS month, count(DISTINCT report_id) AS n_reports,
       CAST(sum(mpal) AS DOUBLE) AS mpal, CAST(sum(stops) AS BIGINT) AS stops
FROM dated WHERE day_first IS NOT NULL GROUP BY ALL
