-- uses: worked_shifts
WITH RECURSIVE clockings AS (
    SELECT DISTINCT employee_id, start_ts, stop_ts FROM worked_shifts WHERE second(start_ts) <> 0
), links AS (
    SELECT x.employee_id AS a, y.employee_id AS b
    FROM clockings x JOIN clockings y USING (start_ts, stop_ts)
    WHERE a <> b
    GROUP BY a, b
    HAVING count(*) >= 5
), reachable(employee_id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT employee_id, b FROM reachable JOIN links ON a = other
)
SELECT
    employee_id,
    (SELECT count(*) FROM links WHERE a = employee_id) AS partners,
    min(other) AS group_id,
    count(*) AS group_size
FROM reachable
GROUP BY employee_id
