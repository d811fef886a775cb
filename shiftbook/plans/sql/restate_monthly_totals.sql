-- uses: clean_worktimes, worked_shifts
WITH states AS (
    SELECT 1 AS is_old, 0 AS is_new, employee_id, month_start, seconds, overtime FROM worked_shifts
    UNION ALL
    SELECT 0, 1, employee_id, month_start, seconds, overtime
    FROM worked_shifts ANTI JOIN clean_worktimes USING (id)
    UNION ALL
    SELECT 0, 1, employee_id, month_start, seconds, overtime FROM checked_shifts WHERE codes = []
)
SELECT
    employee_id, month_start,
    sum(is_old)::BIGINT AS old_shifts,
    sum(is_new)::BIGINT AS new_shifts,
    sum(is_old * seconds)::BIGINT AS old_seconds,
    sum(is_new * seconds)::BIGINT AS new_seconds,
    sum(is_old * overtime)::BIGINT AS old_overtime_seconds,
    sum(is_new * overtime)::BIGINT AS new_overtime_seconds
FROM states
GROUP BY employee_id, month_start
HAVING (old_shifts, old_seconds, old_overtime_seconds)
    <> (new_shifts, new_seconds, new_overtime_seconds)
