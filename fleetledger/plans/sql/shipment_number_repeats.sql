SELECT nr, count(*) AS n_rows, count(DISTINCT report_id) AS n_reports
FROM page_shipments GROUP BY nr HAVING count(*) >= 2
