SELECT feed, record_id, regexp_replace(line, '[\r\n]', ' ', 'g') AS raw_line
FROM (
    SELECT 'employee' AS feed, employee_id AS record_id, concat(employee_id, ';', full_name) AS line
    FROM stored_employees
    UNION ALL
    SELECT 'worktime', id, concat(
        id, ';', employee_id, ';',
        strftime(start_date, '%-d.%m.%Y'), ';', start_time, ';',
        strftime(stop_date, '%-d.%m.%Y'), ';', stop_time
    )
    FROM stored_worktimes
)
