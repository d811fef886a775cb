-- uses: worked_shifts
SELECT
    employee_id, date_trunc('week', start_date)::DATE AS week_start,
    sum(day_seconds)::BIGINT AS seconds,
    sum(shift_overtime)::BIGINT AS shift_overtime_seconds,
    sum(greatest(day_seconds - 28800, 0))::BIGINT AS day_overtime_seconds,
    greatest(sum(day_seconds) - 144000, 0)::BIGINT AS week_overtime_seconds
FROM (
    SELECT employee_id, start_date, sum(seconds) AS day_seconds, sum(overtime) AS shift_overtime
    FROM worked_shifts
    GROUP BY ALL
)
GROUP BY ALL
