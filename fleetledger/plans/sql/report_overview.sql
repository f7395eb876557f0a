WITH sizes AS (SELECT report_id, count(*) AS n_lines FROM lines GROUP BY ALL),
stats AS (
    SELECT report_id, count(*) AS n_records, count(DISTINCT reg_number) AS n_vehicles,
           count(DISTINCT (reg_number, date)) AS n_vehicle_days,
           CAST(sum(mpal) AS DOUBLE) AS mpal, CAST(sum(stops) AS BIGINT) AS stops
    FROM records GROUP BY ALL
)
SELECT s.report_id, s.n_lines, (w.report_id IS NOT NULL) AS withheld,
       coalesce(t.n_records, 0) AS n_records, coalesce(t.n_vehicles, 0) AS n_vehicles,
       coalesce(t.n_vehicle_days, 0) AS n_vehicle_days, t.mpal, t.stops
FROM sizes s LEFT JOIN withheld w USING (report_id) LEFT JOIN stats t USING (report_id)
