SELECT * FROM stored_employees
