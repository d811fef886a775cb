-- uses: present_employees_report
SELECT employee_id AS "ID", full_name AS "Osoba"
FROM stored_employees
WHERE employee_id NOT IN (SELECT "ID" FROM present_employees_report)
