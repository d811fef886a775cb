-- uses: import_employee_files as staged_employees, import_worktime_files as staged_shifts
-- uses: clean_employees, checked_shifts
WITH totals AS (
    SELECT
        employee_id,
        unnest(['hours', 'overtime']) AS report,
        unnest([sum(seconds) * 1000000 // 3600, sum(overtime * 1000000 // 3600)]) AS millionths
    FROM checked_shifts
    WHERE codes = [] AND month_start = DATE '2023-01-01'
    GROUP BY employee_id
)
SELECT
    coalesce(report, 'absent') AS report, employee_id AS "ID", full_name AS "Osoba",
    (millionths::DECIMAL(19, 0) * 0.000001)::DECIMAL(19, 6) AS hours
FROM clean_employees LEFT JOIN totals USING (employee_id)
