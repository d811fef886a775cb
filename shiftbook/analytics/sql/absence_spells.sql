WITH worked AS (
    SELECT DISTINCT employee_id, start_date AS on_date
    FROM stored_worktimes
    WHERE employee_id IS NOT NULL AND start_date IS NOT NULL
), spans AS (
    SELECT employee_id, min(on_date) AS first_worked, max(max(on_date)) OVER () AS horizon
    FROM worked
    GROUP BY employee_id
), away AS (
    SELECT
        *,
        on_date - row_number() OVER (PARTITION BY employee_id ORDER BY on_date)::INTEGER AS spell
    FROM (
        SELECT *, unnest(generate_series(first_worked, horizon, INTERVAL 1 DAY))::DATE AS on_date
        FROM spans
    ) ANTI JOIN worked USING (employee_id, on_date)
)
SELECT
    employee_id,
    min(on_date) AS first_date,
    max(on_date) AS last_date,
    count(*) FILTER (isodow(on_date) <= 5)::INTEGER AS weekdays,
    bool_or(on_date = horizon) AS ongoing
FROM away
GROUP BY employee_id, spell
HAVING weekdays >= 5
