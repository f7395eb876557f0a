SELECT report_id, line_no, string_split(line, ' ')[2:] AS tokens FROM lines WHERE starts_with(line, 'Razem')
