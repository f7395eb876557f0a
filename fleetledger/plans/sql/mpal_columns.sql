WITH l AS (
    SELECT report_id, reg_number, date, list(CAST(mpal AS DOUBLE) ORDER BY line_no) AS mpal_list
    FROM records GROUP BY ALL
),
w AS (SELECT max(len(mpal_list)) AS n FROM l)
SELECT l.report_id, l.reg_number, l.date, CAST(s.slot AS INTEGER) AS slot, l.mpal_list[s.slot] AS mpal
FROM l, w, LATERAL (SELECT unnest(range(1, w.n + 1)) AS slot) s
