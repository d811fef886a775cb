-- uses: reported_months
SELECT
    request_id, report, e.employee_id AS "ID", full_name AS "Osoba",
    CASE report WHEN 'hours' THEN m.hours WHEN 'overtime' THEN m.overtime_hours END AS hours
FROM report_requests r
JOIN stored_employees e ON report IN ('absent', 'hours', 'overtime')
LEFT JOIN reported_months m
    ON m.employee_id = e.employee_id
    AND m.report_year = r.report_year
    AND m.report_month = r.report_month
WHERE if(report = 'absent', m.employee_id IS NULL, m.employee_id IS NOT NULL)
