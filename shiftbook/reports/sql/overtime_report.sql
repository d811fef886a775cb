-- uses: reported_months
SELECT employee_id AS "ID", full_name AS "Osoba", overtime_hours AS "Nadgodziny"
FROM stored_employees JOIN reported_months USING (employee_id)
WHERE report_year = 2023 AND report_month = 1
