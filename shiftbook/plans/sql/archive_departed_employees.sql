SELECT employee_id, full_name, count(id) AS archived_rows, max(start_date) AS last_start_date
FROM stored_employees
ANTI JOIN temp_employees USING (employee_id)
LEFT JOIN stored_worktimes USING (employee_id)
GROUP BY ALL
HAVING count(*) FILTER (start_date >= DATE '2023-01-01') = 0
