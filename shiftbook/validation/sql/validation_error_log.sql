-- uses: checked_shifts
WITH violations AS (
    SELECT 1 AS part, employee_id AS record_id, NULL AS employee, unnest(codes) AS rule_id
    FROM checked_employees
    UNION ALL
    SELECT 2, id, coalesce(employee_id::VARCHAR, 'null'), unnest(codes) FROM checked_shifts
)
SELECT
    row_number() OVER (ORDER BY part, record_id, rule_id) AS id,
    rule_id, record_id,
    if(part = 1, 'Employee', 'WorkTime') || CASE
        WHEN rule_id IN ('E1', 'W1') THEN ' ID ' || record_id || ' is invalid'
        ELSE ' (id: ' || record_id || '); ' || CASE rule_id
            WHEN 'E2' THEN 'Employee full name is empty'
            WHEN 'E3' THEN 'Employee full name contains invalid characters'
            WHEN 'W2' THEN 'Employee ID ' || employee || ' is invalid'
            WHEN 'W3' THEN 'Start date and time is invalid'
            WHEN 'W4' THEN 'Stop date and time is invalid'
            WHEN 'W5' THEN 'Start date and time is after stop date and time'
            WHEN 'R1' THEN 'Employee ID ' || employee || ' does not exist'
        END
    END AS message
FROM violations
