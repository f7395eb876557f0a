SELECT CAST(arrived_at AS DATE) AS day, status, count(*) AS n_files FROM arrivals GROUP BY ALL
