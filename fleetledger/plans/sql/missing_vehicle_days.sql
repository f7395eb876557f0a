SELECT a.report_id, a.reg_number, b.date
FROM (SELECT DISTINCT report_id, reg_number FROM records) a
JOIN (SELECT DISTINCT report_id, date FROM records) b USING (report_id)
WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.report_id = a.report_id AND d.reg_number = a.reg_number AND d.date = b.date)
