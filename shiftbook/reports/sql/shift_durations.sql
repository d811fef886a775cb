-- uses: timed_rows
SELECT
    id, employee_id, month_start, start_ts, stop_ts, seconds,
    ((seconds * 1000000 // 3600)::DECIMAL(19, 0) * 0.000001)::DECIMAL(19, 6) AS hours,
    ((overtime * 1000000 // 3600)::DECIMAL(19, 0) * 0.000001)::DECIMAL(19, 6) AS overtime_hours
FROM timed_rows
