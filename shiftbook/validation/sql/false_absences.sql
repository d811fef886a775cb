-- uses: clean_employees, checked_shifts, timed_rows
SELECT
    employee_id, month_start, full_name,
    count(*) AS rejected_shifts,
    count(DISTINCT start_ts::DATE) AS rejected_days
FROM checked_shifts
JOIN clean_employees USING (employee_id)
ANTI JOIN (
    SELECT employee_id, month_start FROM checked_shifts WHERE codes = []
    UNION
    SELECT employee_id, month_start FROM timed_rows
) present USING (employee_id, month_start)
WHERE codes <> [] AND start_ts IS NOT NULL
GROUP BY ALL
