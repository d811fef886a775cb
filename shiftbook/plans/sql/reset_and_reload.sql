-- uses: loaded_tables
SELECT 'before' AS stage, *
FROM (
    SELECT 'temp_employees' AS table_name, count(*) AS row_count, max(employee_id) AS max_id
    FROM temp_employees
    UNION ALL SELECT 'temp_worktimes', count(*), max(id) FROM temp_worktimes
    UNION ALL SELECT 'employees', count(*), max(employee_id) FROM stored_employees
    UNION ALL SELECT 'worktimes', count(*), max(id) FROM stored_worktimes
    UNION ALL SELECT 'validation_errors', count(*), max(id) FROM stored_errors
)
UNION ALL SELECT 'reset', table_name, 0, NULL FROM loaded_tables
UNION ALL SELECT 'reloaded', table_name, row_count, max_id FROM loaded_tables
