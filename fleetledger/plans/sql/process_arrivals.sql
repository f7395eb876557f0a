SELECT file_id, file_name, report_id, status FROM arrivals
