WITH patterns(code, pattern) AS (
    VALUES
        ('E1', 'Employee ID -?\d+ is invalid'),
        ('E2', 'Employee \(id: -?\d+\); Employee full name is empty'),
        ('E3', 'Employee \(id: -?\d+\); Employee full name contains invalid characters'),
        ('W1', 'WorkTime ID -?\d+ is invalid'),
        ('W2', 'WorkTime \(id: -?\d+\); Employee ID -?\d+ is invalid'),
        ('W3', 'WorkTime \(id: -?\d+\); Start date and time is invalid'),
        ('W4', 'WorkTime \(id: -?\d+\); Stop date and time is invalid'),
        ('W5', 'WorkTime \(id: -?\d+\); Start date and time is after stop date and time'),
        ('R1', 'WorkTime \(id: -?\d+\); Employee ID (-?\d+|null) does not exist')
), recognised AS (
    SELECT id, code, TRY_CAST(regexp_extract_all(message, '-?\d+') AS BIGINT[]) AS numbers
    FROM stored_errors JOIN patterns ON regexp_full_match(message, pattern)
    WHERE list_count(numbers) = len(numbers)
)
SELECT
    id, code AS rule_id, numbers[1] AS record_id, numbers[2] AS named_employee_id,
    CASE
        WHEN code IS NULL THEN 'unrecognised'
        WHEN code LIKE 'E_' THEN CASE
            WHEN numbers[1] IN (SELECT employee_id FROM stored_employees) THEN 'loaded'
            WHEN numbers[1] IN (SELECT employee_id FROM temp_employees) THEN 'staged'
            ELSE 'open'
        END
        WHEN numbers[1] IN (SELECT w.id FROM stored_worktimes w) THEN 'loaded'
        WHEN numbers[1] IN (SELECT w.id FROM temp_worktimes w) THEN 'staged'
        ELSE 'open'
    END AS status
FROM stored_errors LEFT JOIN recognised USING (id)
