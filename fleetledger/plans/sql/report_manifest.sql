SELECT path, arg_max(file_name, (arrived_at, file_id)) AS file_name,
       arg_max(size_bytes, (arrived_at, file_id)) AS size_bytes, max(arrived_at) AS arrived_at,
       ends_with(arg_max(file_name, (arrived_at, file_id)), '.csv') AS is_report,
       CASE WHEN ends_with(arg_max(file_name, (arrived_at, file_id)), '.csv')
            THEN regexp_replace(regexp_replace(arg_max(file_name, (arrived_at, file_id)), '^_+', ''), '\.csv$', '') END AS report_id
FROM report_files GROUP BY path
