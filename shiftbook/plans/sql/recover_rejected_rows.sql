-- A repaired name or time is valid by construction, so a repair strikes out the rules on it.
-- uses: checked_shifts, repair_employee_names, repair_rejected_shifts
WITH roster AS (
    SELECT
        employee_id, codes,
        if(proposed_name IS NULL, codes, []) AS remaining,
        coalesce(proposed_name, e.full_name) AS full_name
    FROM checked_employees e LEFT JOIN repair_employee_names USING (employee_id)
), shifts AS (
    SELECT
        id, s.employee_id, codes,
        list_filter(codes, lambda code:
            code IN ('W1', 'W2') OR (code <> 'R1' AND repaired IS NOT TRUE)
        ) AS remaining,
        coalesce(r.start_ts, s.start_ts) AS start_ts,
        coalesce(r.stop_ts, s.stop_ts) AS stop_ts
    FROM checked_shifts s LEFT JOIN repair_rejected_shifts r USING (id)
), outcomes AS (
    SELECT
        'employee' AS entity, employee_id AS record_id, codes, remaining, full_name,
        NULL AS start_ts, NULL AS stop_ts
    FROM roster
    UNION ALL
    SELECT
        'worktime', id, s.codes,
        if(s.remaining = [] AND e.employee_id IS NULL, ['R1'], s.remaining),
        full_name, start_ts, stop_ts
    FROM shifts s LEFT JOIN roster e ON e.employee_id = s.employee_id AND e.remaining = []
)
SELECT
    entity, record_id,
    array_to_string(codes, ',') AS rules_before,
    array_to_string(remaining, ',') AS rules_after,
    remaining = [] AS recovered,
    if(recovered, full_name, NULL) AS full_name,
    if(recovered, start_ts, NULL) AS start_ts,
    if(recovered, stop_ts, NULL) AS stop_ts
FROM outcomes
WHERE codes <> []
