WITH t AS (SELECT report_id, count(*) AS n_total_lines FROM lines WHERE starts_with(line, 'Razem') GROUP BY ALL),
p AS (SELECT report_id, count(*) AS n_placed FROM placed GROUP BY ALL),
k AS (SELECT report_id, count(*) AS n_kept FROM kept GROUP BY ALL)
SELECT t.report_id, t.n_total_lines, coalesce(k.n_kept, 0) AS n_kept,
       coalesce(p.n_placed, 0) - coalesce(k.n_kept, 0) AS n_repeats,
       t.n_total_lines - coalesce(p.n_placed, 0) AS n_unplaced
FROM t LEFT JOIN p USING (report_id) LEFT JOIN k USING (report_id)
