WITH d_sums AS (
    SELECT delivery_id, reg_number, date, sum(mpal) AS mpal, CAST(sum(stops) AS BIGINT) AS stops, sum(amount) AS amount
    FROM d_records GROUP BY ALL
),
d_steps AS (
    SELECT delivery_id, report_id, lag(delivery_id) OVER (PARTITION BY report_id ORDER BY arrived_at, delivery_id) AS previous_id
    FROM d_outcomes WHERE status = 'processed'
),
d_keys AS (
    SELECT DISTINCT s.delivery_id, previous_id, report_id, reg_number, date
    FROM d_steps s JOIN d_sums v ON v.delivery_id IN (s.delivery_id, s.previous_id) WHERE previous_id IS NOT NULL
)
SELECT k.delivery_id, previous_id, report_id, k.reg_number, k.date,
       CAST(o.mpal AS DOUBLE) AS old_mpal, CAST(n.mpal AS DOUBLE) AS new_mpal, o.stops AS old_stops, n.stops AS new_stops,
       CAST(o.amount AS DOUBLE) AS old_amount, CAST(n.amount AS DOUBLE) AS new_amount
FROM d_keys k
LEFT JOIN d_sums o ON o.delivery_id = k.previous_id AND o.reg_number = k.reg_number AND o.date = k.date
LEFT JOIN d_sums n ON n.delivery_id = k.delivery_id AND n.reg_number = k.reg_number AND n.date = k.date
WHERE (o.delivery_id IS NULL) <> (n.delivery_id IS NULL)
   OR (o.mpal, o.stops, o.amount) IS DISTINCT FROM (n.mpal, n.stops, n.amount)
