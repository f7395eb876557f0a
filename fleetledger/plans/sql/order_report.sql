WITH s AS (
    SELECT report_id, reg_number, CAST(sum(mpal) AS DOUBLE) AS mpal, CAST(sum(stops) AS BIGINT) AS stops
    FROM records GROUP BY ALL
)
SELECT report_id, CAST(row_number() OVER (PARTITION BY report_id ORDER BY reg_number COLLATE "C") AS INTEGER) AS pos,
       reg_number, mpal, stops
FROM s
