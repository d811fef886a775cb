-- uses: shift_lines, roster_lines as staged_employees, checked_employees
SELECT
    s.file_id, s.line_no, s.id, s.employee_id, e.file_id AS roster_file_id, e.full_name,
    CASE WHEN e.codes IS NULL THEN 'unknown' WHEN e.codes = [] THEN 'valid' ELSE 'rejected' END
        AS status
FROM shift_lines s
LEFT JOIN checked_employees e ON e.employee_id = s.employee_id AND e.received_at <= s.received_at
QUALIFY row_number() OVER (
    PARTITION BY s.file_id, s.line_no ORDER BY e.received_at DESC, e.file_id DESC, e.line_no DESC
) = 1
