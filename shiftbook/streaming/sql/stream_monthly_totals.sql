-- uses: checked_shifts
SELECT
    employee_id, month_start, full_name,
    count(*) AS shift_count,
    ((sum(seconds) * 1000000 // 3600)::DECIMAL(19, 0) * 0.000001)::DECIMAL(19, 6) AS hours,
    (sum(overtime * 1000000 // 3600)::DECIMAL(19, 0) * 0.000001)::DECIMAL(19, 6) AS overtime_hours
FROM checked_shifts JOIN temp_employees USING (employee_id)
WHERE codes = []
GROUP BY ALL
