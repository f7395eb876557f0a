WITH sizes AS (SELECT report_id, count(*) AS n FROM lines GROUP BY ALL),
big AS (SELECT report_id FROM sizes ORDER BY n DESC, report_id ASC LIMIT 1)
SELECT report_id, reg_number, CAST(sum(mpal) AS DOUBLE) AS mpal, CAST(sum(stops) AS BIGINT) AS stops
FROM records WHERE report_id IN (SELECT report_id FROM big) GROUP BY ALL
