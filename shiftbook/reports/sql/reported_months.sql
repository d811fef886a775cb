-- Hours are truncated once per total, overtime once per shift.
-- uses: timed_rows
SELECT
    employee_id, year(start_date) AS report_year, month(start_date) AS report_month,
    ((sum(seconds) * 1000000 // 3600)::DECIMAL(19, 0) * 0.000001)::DECIMAL(19, 6) AS hours,
    (sum(overtime * 1000000 // 3600)::DECIMAL(19, 0) * 0.000001)::DECIMAL(19, 6) AS overtime_hours
FROM timed_rows
GROUP BY ALL
