WITH grids AS (
    SELECT report_id, 'mpal' AS sheet, date AS row_label, reg_number AS label, mpal AS value FROM daily
    UNION ALL
    SELECT report_id, 'del_rec', reg_number, date, n_totals FROM daily
    UNION ALL
    SELECT report_id, 'stops', strftime(day, '%Y-%m-%d'), reg_number, sum(stops) FROM parsed
    WHERE report_id NOT IN (SELECT report_id FROM parsed WHERE day IS NULL) GROUP BY ALL
),
full_grid AS (
    SELECT report_id, sheet, row_label, label, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT report_id, sheet, row_label FROM grids)
    JOIN (SELECT DISTINCT report_id, sheet, label FROM grids) USING (report_id, sheet)
    LEFT JOIN grids USING (report_id, sheet, row_label, label)
)
SELECT report_id, sheet, row_label, CAST(row_number() OVER (PARTITION BY report_id, sheet ORDER BY row_label) AS INTEGER) AS pos,
       list(label ORDER BY label) AS col_labels, list(CAST(value AS DOUBLE) ORDER BY label) AS cells
FROM full_grid GROUP BY report_id, sheet, row_label
