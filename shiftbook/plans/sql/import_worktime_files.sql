-- uses: shift_lines, file_admission_report
SELECT id, employee_id, start_date, start_time, stop_date, stop_time
FROM shift_lines JOIN file_admission_report USING (file_id)
WHERE feed = 'worktime' AND verdict = 'loaded'
