SELECT g.report_id, g.reg_number, g.date, CAST(coalesce(d.n_totals, 0) AS BIGINT) AS n_totals,
       CASE coalesce(d.n_totals, 0) WHEN 0 THEN 'orange' WHEN 1 THEN 'red' WHEN 2 THEN 'green' ELSE 'blue' END AS color
FROM (SELECT a.report_id, a.reg_number, b.date
      FROM (SELECT DISTINCT report_id, reg_number FROM records) a
      JOIN (SELECT DISTINCT report_id, date FROM records) b USING (report_id)) g
LEFT JOIN daily d USING (report_id, reg_number, date)
