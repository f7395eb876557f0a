SELECT g.report_id, g.date, g.reg_number, CAST(coalesce(d.mpal, 0) AS DOUBLE) AS mpal
FROM (SELECT DISTINCT a.report_id, a.date, b.reg_number
      FROM (SELECT DISTINCT report_id, date FROM records) a
      JOIN (SELECT DISTINCT report_id, reg_number FROM records) b USING (report_id)) g
LEFT JOIN daily d USING (report_id, date, reg_number)
