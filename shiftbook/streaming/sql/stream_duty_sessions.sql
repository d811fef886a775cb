-- uses: worked_shifts
WITH marked AS (
    SELECT *, start_ts > INTERVAL 2 HOUR + max(stop_ts) OVER (
        PARTITION BY employee_id ORDER BY start_ts, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens
    FROM worked_shifts
)
SELECT
    employee_id,
    min(start_ts) AS session_start,
    max(stop_ts) AS session_end,
    count(*) AS shift_count,
    sum(seconds)::BIGINT AS seconds
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY employee_id ORDER BY start_ts, id) AS run
    FROM marked
)
GROUP BY employee_id, run
