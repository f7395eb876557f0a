SELECT report_id, CAST(max(n_totals) AS INTEGER) AS max_len FROM daily GROUP BY ALL
