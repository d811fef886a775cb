-- uses: worked_shifts
SELECT
    employee_id,
    min(start_date) AS first_date,
    max(start_date) AS last_date,
    count(DISTINCT start_date)::INTEGER AS days,
    count(*) AS shift_count,
    sum(seconds)::BIGINT AS seconds
FROM (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY employee_id ORDER BY start_date)::INTEGER AS place,
        start_date - place AS run
    FROM worked_shifts
)
GROUP BY employee_id, run
HAVING count(DISTINCT start_date) >= 6
