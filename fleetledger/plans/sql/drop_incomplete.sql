SELECT report_id, line_no, reg_number, date, pieces[2:] AS tokens FROM placed
