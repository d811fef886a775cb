-- uses: checked_shifts
SELECT entity, record_id, array_to_string(codes, ',') AS rules, codes = [] AS accepted
FROM (
    SELECT 'employee' AS entity, employee_id AS record_id, codes FROM checked_employees
    UNION ALL
    SELECT 'worktime', id, codes FROM checked_shifts
)
