SELECT d.report_id, d.reg_number, d.date, CAST(d.mpal AS DOUBLE) AS mpal, d.stops, d.n_totals, l.mpal_list
FROM daily d
JOIN (SELECT report_id, reg_number, date, list(CAST(mpal AS DOUBLE) ORDER BY line_no) AS mpal_list
      FROM records GROUP BY ALL) l USING (report_id, reg_number, date)
