WITH cells AS (
    SELECT coalesce(d.n_totals, 0) AS n
    FROM (SELECT a.report_id, a.reg_number, b.date
          FROM (SELECT DISTINCT report_id, reg_number FROM records) a
          JOIN (SELECT DISTINCT report_id, date FROM records) b USING (report_id)) g
    LEFT JOIN daily d USING (report_id, reg_number, date)
)
SELECT DISTINCT CAST(n AS BIGINT) AS n_totals,
       CASE WHEN n = 0 THEN 'orange' WHEN n = 1 THEN 'red' WHEN n = 2 THEN 'green' WHEN n > 2 THEN 'blue' ELSE 'white' END AS color
FROM cells
