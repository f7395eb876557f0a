WITH r AS (
    SELECT *, regexp_replace(regexp_replace(file_name, '^_+', ''), '\.csv$', '') AS report_id
    FROM report_files WHERE ends_with(file_name, '.csv')
)
SELECT report_id, count(*) AS n_arrivals, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       arg_max(file_id, (arrived_at, file_id)) AS latest_file_id
FROM r GROUP BY report_id HAVING count(*) >= 2
