SELECT * FROM temp_employees
