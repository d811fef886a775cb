-- uses: upsert_employees, upsert_worktimes, validation_error_log
WITH merged AS (
    SELECT 'employee' AS entity, employee_id AS record_id, action, full_name FROM upsert_employees
    UNION ALL
    SELECT 'worktime', id, w.action, full_name
    FROM upsert_worktimes w LEFT JOIN upsert_employees USING (employee_id)
), logged AS (
    SELECT
        if(rule_id LIKE 'E%', 'employee', 'worktime') AS entity, record_id,
        string_agg(message, '|' ORDER BY id) AS joined
    FROM validation_error_log
    GROUP BY ALL
)
SELECT
    entity, record_id,
    if(joined IS NULL, merged.action, 'rejected') AS action,
    merged.action IS NOT NULL AS in_table,
    full_name,
    coalesce(joined, '') AS messages
FROM merged FULL JOIN logged USING (entity, record_id)
