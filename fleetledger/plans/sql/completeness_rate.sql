WITH cells AS (
    SELECT g.report_id, coalesce(d.n_totals, 0) AS n
    FROM (SELECT a.report_id, a.reg_number, b.date
          FROM (SELECT DISTINCT report_id, reg_number FROM records) a
          JOIN (SELECT DISTINCT report_id, date FROM records) b USING (report_id)) g
    LEFT JOIN daily d USING (report_id, reg_number, date)
)
SELECT report_id, count(*) AS n_cells,
       CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) AS n_orange,
       CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS n_red,
       CAST(count(*) FILTER (WHERE n = 2) AS BIGINT) AS n_green,
       CAST(count(*) FILTER (WHERE n > 2) AS BIGINT) AS n_blue,
       count(*) FILTER (WHERE n = 2) / count(*) AS green_share
FROM cells GROUP BY ALL
