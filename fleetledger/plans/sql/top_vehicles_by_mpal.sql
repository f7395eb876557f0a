WITH s AS (
    SELECT report_id, reg_number, sum(mpal) AS m, CAST(sum(stops) AS BIGINT) AS stops FROM records GROUP BY ALL
)
SELECT report_id, CAST(rank AS INTEGER) AS rank, reg_number, CAST(m AS DOUBLE) AS mpal, stops
FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY m DESC, reg_number COLLATE "C" ASC) AS rank FROM s)
WHERE rank <= 3
