-- uses: data_lines
SELECT
    feed, file_id, line_no,
    if(
        feed = 'employee',
        ['employee_id', 'full_name'],
        ['id', 'employee_id', 'start_date', 'start_time', 'stop_date', 'stop_time']
    )[faulty_at] AS column_name,
    if(faulty_at <= len(ids), 'conversion', 'truncation') AS reason,
    raw_line
FROM data_lines
WHERE faulty_at IS NOT NULL
