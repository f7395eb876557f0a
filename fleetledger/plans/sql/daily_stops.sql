SELECT report_id, reg_number, date, stops FROM daily
