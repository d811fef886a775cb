-- uses: checked_employees, checked_shift_rows
SELECT s.* REPLACE (if(s.codes = [] AND e.employee_id IS NULL, ['R1'], s.codes) AS codes)
FROM checked_shift_rows s
LEFT JOIN (SELECT * FROM checked_employees WHERE codes = []) e ON e.employee_id = s.employee_id
