SELECT report_id, line_no, reg_number, date, day_first AS day
FROM dated
WHERE day_first IS NOT NULL
  AND date_trunc('month', day_first) <> CAST(strptime(substr(report_id, 1, 7) || '_01', '%Y_%m_%d') AS DATE)
