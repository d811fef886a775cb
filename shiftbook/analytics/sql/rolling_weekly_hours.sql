-- uses: worked_shifts
WITH weekly AS (
    SELECT employee_id, date_trunc('week', start_date)::DATE AS week_start, sum(seconds) AS total
    FROM worked_shifts
    GROUP BY ALL
)
SELECT
    employee_id, w.week_start, w.total::BIGINT AS seconds,
    sum(earlier.total)::BIGINT AS window_seconds,
    window_seconds / 17 / 3600 AS average_hours,
    window_seconds > 2937600 AS over_limit
FROM weekly w JOIN weekly earlier USING (employee_id)
WHERE w.week_start - earlier.week_start BETWEEN 0 AND 16 * 7
GROUP BY employee_id, w.week_start, w.total
