-- uses: clean_employees
SELECT
    employee_id,
    coalesce(n.full_name, s.full_name) AS full_name,
    s.full_name AS previous_name,
    CASE
        WHEN s.employee_id IS NULL THEN 'inserted'
        WHEN n.employee_id IS NULL THEN 'kept'
        WHEN n.full_name = s.full_name THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM stored_employees s FULL JOIN clean_employees n USING (employee_id)
