-- The five tables after the staged rows have been validated.
-- uses: clean_employees, clean_worktimes, validation_error_log
SELECT
    table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
    TRY_CAST(coalesce(sum(id), 0) AS BIGINT) AS id_sum
FROM unnest(['temp_employees', 'temp_worktimes', 'employees', 'worktimes', 'validation_errors'])
    AS five(table_name)
LEFT JOIN (
    SELECT 'temp_employees' AS table_name, employee_id AS id FROM staged_employees
    UNION ALL SELECT 'temp_worktimes', id FROM staged_shifts
    UNION ALL SELECT 'employees', employee_id FROM clean_employees
    UNION ALL SELECT 'worktimes', id FROM clean_worktimes
    UNION ALL SELECT 'validation_errors', id FROM validation_error_log
) USING (table_name)
GROUP BY table_name
