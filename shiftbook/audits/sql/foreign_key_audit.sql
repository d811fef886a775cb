SELECT check_name, employee_id, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT 'stored' AS check_name, employee_id, id
    FROM stored_worktimes ANTI JOIN stored_employees USING (employee_id)
    UNION ALL
    SELECT 'staged', employee_id, id
    FROM temp_worktimes ANTI JOIN temp_employees USING (employee_id)
    UNION ALL
    SELECT 'roster_swap', employee_id, id
    FROM stored_worktimes ANTI JOIN temp_employees USING (employee_id)
)
WHERE employee_id IS NOT NULL
GROUP BY ALL
