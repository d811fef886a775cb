-- uses: checked_employees
SELECT employee_id, full_name FROM checked_employees WHERE codes = []
