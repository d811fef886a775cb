SELECT 'employee' AS feed, file_id, line_no, received_at, raw_line FROM employee_lines
UNION ALL
SELECT 'worktime', file_id, line_no, received_at, raw_line FROM worktime_lines
