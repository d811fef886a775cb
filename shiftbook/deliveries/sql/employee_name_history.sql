-- uses: roster_lines as staged_employees, checked_employees
WITH marked AS (
    SELECT *, full_name IS DISTINCT FROM lag(full_name) OVER in_order AS opens
    FROM checked_employees
    WHERE codes = []
    WINDOW in_order AS (PARTITION BY employee_id ORDER BY file_id, line_no)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY employee_id ORDER BY file_id, line_no) AS run
    FROM marked
)
SELECT
    employee_id, run::INTEGER AS version, full_name,
    first(received_at ORDER BY file_id, line_no) AS valid_from,
    lead(valid_from) OVER (PARTITION BY employee_id ORDER BY run) AS valid_to,
    count(*) AS line_count
FROM numbered
GROUP BY employee_id, run, full_name
