SELECT report_id, reg_number, date, n_totals FROM daily
