-- uses: worked_shifts
WITH RECURSIVE openings AS (
    SELECT employee_id, 1 AS day_no, min(start_ts) AS opens_at
    FROM worked_shifts
    GROUP BY employee_id
    UNION ALL
    SELECT o.employee_id, day_no + 1, min(start_ts)
    FROM openings o
    JOIN worked_shifts s ON s.employee_id = o.employee_id AND start_ts >= opens_at + INTERVAL 1 DAY
    GROUP BY o.employee_id, day_no
)
SELECT
    o.employee_id, day_no, opens_at,
    count(*) AS shift_count,
    sum(s.seconds)::BIGINT AS seconds,
    greatest(sum(s.seconds) - 28800, 0)::BIGINT AS overtime_seconds
FROM worked_shifts s ASOF JOIN openings o ON s.employee_id = o.employee_id AND start_ts >= opens_at
GROUP BY o.employee_id, day_no, opens_at
