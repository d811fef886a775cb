-- uses: shift_lines
SELECT
    id, employee_id, start_date, start_time, stop_date, stop_time, file_id, line_no,
    count(*) OVER (PARTITION BY id) AS line_count
FROM shift_lines
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1
