-- uses: worked_shifts
SELECT
    employee_id,
    year(start_date)::INTEGER AS work_year,
    min(start_date) AS crossed_on,
    arg_min(so_far, start_date)::BIGINT AS seconds_at_crossing,
    max(so_far)::BIGINT AS year_seconds
FROM (
    SELECT
        *,
        sum(overtime) OVER (PARTITION BY employee_id, year(start_date) ORDER BY start_date)
            AS so_far
    FROM worked_shifts
)
WHERE so_far > 540000
GROUP BY ALL
