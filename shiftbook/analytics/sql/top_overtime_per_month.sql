-- uses: worked_shifts
SELECT
    month_start, employee_id, full_name,
    sum(overtime)::BIGINT AS overtime_seconds,
    rank() OVER (PARTITION BY month_start ORDER BY overtime_seconds DESC)::INTEGER AS place,
    overtime_seconds / sum(overtime_seconds) OVER (PARTITION BY month_start) AS share
FROM worked_shifts LEFT JOIN stored_employees USING (employee_id)
GROUP BY month_start, employee_id, full_name
QUALIFY place <= 10 AND overtime_seconds > 0
