-- uses: worked_shifts
WITH medians AS (
    SELECT employee_id, list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds
    FROM worked_shifts
    GROUP BY employee_id
    HAVING count(*) >= 10
), compared AS (
    SELECT *, abs(seconds - median_seconds) AS distance
    FROM worked_shifts JOIN medians USING (employee_id)
), spreads AS (
    SELECT employee_id, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS spread_seconds
    FROM compared
    GROUP BY employee_id
)
SELECT
    id, employee_id, seconds, median_seconds, spread_seconds,
    if(seconds > median_seconds, 'long', 'short') AS direction
FROM compared JOIN spreads USING (employee_id)
WHERE distance > 14400 AND distance > 5 * spread_seconds
