-- uses: clean_employees, clean_worktimes, validation_error_log
WITH ids AS (
    SELECT 'employees' AS table_name, s.employee_id AS stored_id, n.employee_id AS new_id
    FROM stored_employees s FULL JOIN clean_employees n ON n.employee_id = s.employee_id
    UNION ALL
    SELECT 'worktimes', s.id, n.id
    FROM stored_worktimes s FULL JOIN clean_worktimes n ON n.id = s.id
    UNION ALL
    SELECT 'validation_errors', id, NULL FROM stored_errors
    UNION ALL
    SELECT 'validation_errors', NULL, id + (SELECT coalesce(max(s.id), 0) FROM stored_errors s)
    FROM validation_error_log
)
SELECT
    table_name,
    count(stored_id) AS rows_before,
    count(new_id) FILTER (stored_id IS NULL) AS appended,
    count(new_id) FILTER (stored_id IS NOT NULL) AS refused,
    count(coalesce(stored_id, new_id)) AS rows_after,
    max(coalesce(stored_id, new_id)) AS max_id
FROM unnest(['employees', 'worktimes', 'validation_errors']) AS three(table_name)
LEFT JOIN ids USING (table_name)
GROUP BY table_name
