-- uses: worked_shifts
SELECT
    employee_id, month_start, full_name,
    count(id) AS shift_count,
    count(id) = 0 AS absent,
    ((coalesce(sum(seconds), 0) * 1000000 // 3600)::DECIMAL(19, 0) * 0.000001)::DECIMAL(19, 6)
        AS hours,
    (coalesce(sum(overtime * 1000000 // 3600), 0)::DECIMAL(19, 0) * 0.000001)::DECIMAL(19, 6)
        AS overtime_hours,
    sum(overtime_hours) OVER (
        PARTITION BY employee_id, year(month_start) ORDER BY month_start
    )::DECIMAL(19, 6) AS ytd_overtime_hours
FROM (SELECT * FROM stored_employees, (SELECT DISTINCT month_start FROM worked_shifts))
LEFT JOIN worked_shifts USING (employee_id, month_start)
GROUP BY employee_id, month_start, full_name
