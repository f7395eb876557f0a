WITH d_close AS (
    SELECT report_id, max_by(delivery_id, (arrived_at, delivery_id)) FILTER (
               arrived_at < CAST(try_strptime(report_id[1:7], '%Y_%m') AS DATE) + INTERVAL 1 MONTH + INTERVAL 15 DAY) AS closed_id,
           max_by(delivery_id, (arrived_at, delivery_id)) AS current_id
    FROM d_outcomes WHERE status = 'processed' AND try_strptime(report_id[1:7], '%Y_%m') IS NOT NULL GROUP BY report_id
),
d_paid AS (SELECT delivery_id, sum(amount) AS amount FROM d_records GROUP BY delivery_id)
SELECT report_id, closed_id, current_id, CAST(coalesce(c.amount, 0) AS DOUBLE) AS closed_amount,
       CAST(coalesce(n.amount, 0) AS DOUBLE) AS current_amount, CAST(coalesce(n.amount, 0) - coalesce(c.amount, 0) AS DOUBLE) AS adjustment
FROM d_close LEFT JOIN d_paid c ON c.delivery_id = closed_id LEFT JOIN d_paid n ON n.delivery_id = current_id
