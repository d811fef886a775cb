-- uses: shift_lines, roster_lines as staged_employees, checked_employees
SELECT
    file_id, line_no, id, employee_id,
    CASE
        WHEN announced_at <= received_at THEN 'known'
        WHEN announced_at <= received_at + INTERVAL 14 DAY THEN 'waited'
        ELSE 'unmatched'
    END AS status,
    if(status = 'unmatched', NULL, greatest(announced_at, received_at)) AS released_at
FROM shift_lines
LEFT JOIN (
    SELECT employee_id, min(received_at) AS announced_at
    FROM checked_employees
    WHERE codes = []
    GROUP BY employee_id
) USING (employee_id)
