SELECT substr(report_id, 1, 7) AS month, count(DISTINCT report_id) AS n_reports,
       count(DISTINCT (report_id, reg_number)) AS n_vehicles, count(*) AS n_records,
       CAST(sum(mpal) AS DOUBLE) AS mpal, CAST(sum(stops) AS BIGINT) AS stops
FROM records GROUP BY ALL
