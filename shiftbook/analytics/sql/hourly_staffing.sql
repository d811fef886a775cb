-- uses: hour_pieces
SELECT
    hour_start,
    count(*) AS shift_count,
    count(DISTINCT employee_id) AS employee_count,
    sum(covered)::BIGINT AS seconds
FROM hour_pieces
WHERE covered > 0
GROUP BY hour_start
