SELECT report_id, date, CAST(sum(mpal) AS DOUBLE) AS mpal, CAST(sum(stops) AS BIGINT) AS stops,
       count(DISTINCT reg_number) AS n_vehicles
FROM records GROUP BY ALL
