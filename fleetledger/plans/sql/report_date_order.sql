SELECT report_id, date, date_order, n_votes, CASE date_order WHEN 'dmy' THEN dmy WHEN 'mdy' THEN mdy WHEN 'ymd' THEN ymd END AS day
FROM d_texts JOIN d_order USING (report_id)
