SELECT report_id, reg_number, CAST(sum(mpal) AS DOUBLE) AS mpal, CAST(sum(stops) AS BIGINT) AS stops
FROM records
WHERE report_id IN (SELECT report_id FROM arrivals WHERE status = 'processed')
GROUP BY ALL
