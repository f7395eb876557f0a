SELECT report_id, line_no, line, reg_number, date, CAST(mpal AS DOUBLE) AS mpal, stops FROM records
