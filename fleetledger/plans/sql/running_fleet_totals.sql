SELECT report_id[1:7] AS month, reg_number, count(DISTINCT report_id) AS n_reports,
       CAST(sum(mpal) AS DOUBLE) AS mpal, CAST(sum(stops) AS BIGINT) AS stops
FROM d_records WHERE delivery_id IN (SELECT delivery_id FROM d_in_force)
GROUP BY ALL
