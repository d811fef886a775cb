-- uses: checked_shifts
SELECT
    s.employee_id,
    if(e.employee_id IS NULL, 'missing', 'rejected') AS cause,
    e.full_name,
    count(*) AS shift_count,
    sum(seconds)::BIGINT AS seconds,
    sum(overtime)::BIGINT AS overtime_seconds,
    min(start_ts)::DATE AS first_date,
    max(start_ts)::DATE AS last_date
FROM checked_shifts s
LEFT JOIN temp_employees e ON e.employee_id = s.employee_id
WHERE codes = ['R1'] AND s.employee_id IS NOT NULL
GROUP BY ALL
