WITH RECURSIVE named AS (
    SELECT *, trim(regexp_replace(lower(full_name), '[\p{Z}\t-\r\x{85}]+', ' ', 'g'), ' ') AS plain
    FROM stored_employees
    WHERE plain <> ''
), shortened AS (
    SELECT employee_id, place, plain[:place - 1] || plain[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(plain))) AS place FROM named)
), one_way AS (
    SELECT x.employee_id AS a, y.employee_id AS b
    FROM shortened x JOIN shortened y USING (place, rest)
    UNION
    SELECT x.employee_id, y.employee_id FROM shortened x JOIN named y ON y.plain = x.rest
), links AS (
    SELECT a, b FROM one_way UNION SELECT b, a FROM one_way
), reachable(employee_id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT employee_id, b FROM reachable JOIN links ON a = other
)
SELECT employee_id, full_name, min(other) AS group_id, count(*) AS group_size
FROM reachable JOIN named USING (employee_id)
GROUP BY ALL
HAVING count(*) > 1
