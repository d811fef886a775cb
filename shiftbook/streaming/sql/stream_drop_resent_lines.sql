-- uses: shift_lines
SELECT DISTINCT id, employee_id, start_date, start_time, stop_date, stop_time FROM shift_lines
