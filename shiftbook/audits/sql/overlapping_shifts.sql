-- uses: worked_shifts
WITH common AS (
    SELECT
        a.id, employee_id,
        greatest(a.start_ts, b.start_ts) AS common_start,
        least(a.stop_ts, b.stop_ts) AS common_stop
    FROM worked_shifts a JOIN worked_shifts b USING (employee_id)
    WHERE a.id <> b.id AND common_start < common_stop
)
SELECT
    id, employee_id,
    count(*) AS overlap_count,
    sum(greatest(date_diff('second', greatest(common_start, reached), common_stop), 0))::BIGINT
        AS shared_seconds
FROM (
    SELECT *, max(common_stop) OVER (
        PARTITION BY id ORDER BY common_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM common
)
GROUP BY id, employee_id
