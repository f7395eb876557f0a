SELECT delivery_id, report_id, status,
       CASE WHEN status = 'processed' THEN (SELECT count(*) FROM d_records r WHERE r.delivery_id = o.delivery_id) ELSE 0 END AS n_records,
       delivery_id IN (SELECT delivery_id FROM d_in_force) AS in_force
FROM d_outcomes o
