SELECT report_id, reg_number, date, CAST(mpal AS DOUBLE) AS mpal FROM daily
