SELECT report_id, reg_number, CAST(sum(mpal) AS DOUBLE) AS mpal, CAST(sum(stops) AS BIGINT) AS stops
FROM records GROUP BY ALL
