-- uses: worked_shifts
SELECT
    employee_id,
    max(stop_ts) OVER (
        PARTITION BY employee_id ORDER BY start_ts, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS rest_start,
    start_ts AS rest_end,
    date_diff('second', rest_start, rest_end) AS rest_seconds,
    id AS next_id
FROM worked_shifts
WHERE seconds > 0
QUALIFY rest_seconds > 0 AND rest_seconds < 39600
