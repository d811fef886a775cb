WITH cells AS (
    SELECT employee_id, column_name, coalesce(field, '') AS value
    FROM temp_worktimes
    UNPIVOT INCLUDE NULLS (field FOR column_name IN (start_date, start_time, stop_date, stop_time))
)
SELECT
    column_name,
    regexp_replace(regexp_replace(value, '\p{L}+', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
    count(*) AS row_count,
    count(DISTINCT employee_id) AS employee_count,
    min(value) AS example
FROM cells
GROUP BY ALL
