-- uses: worked_shifts
SELECT
    employee_id, month_start,
    sum(seconds)::BIGINT AS gross_seconds,
    sum(greatest(date_diff('second', greatest(start_ts, reached), stop_ts), 0))::BIGINT
        AS net_seconds,
    gross_seconds - net_seconds AS double_counted_seconds
FROM (
    SELECT *, max(stop_ts) OVER (
        PARTITION BY employee_id, month_start ORDER BY start_ts, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM worked_shifts
)
GROUP BY employee_id, month_start
