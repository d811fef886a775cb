-- uses: import_employee_files as staged_employees, import_worktime_files as staged_shifts
-- uses: loaded_tables
SELECT * FROM loaded_tables
