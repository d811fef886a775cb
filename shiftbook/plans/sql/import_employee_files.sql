-- uses: roster_lines, file_admission_report
SELECT employee_id, full_name
FROM roster_lines JOIN file_admission_report USING (file_id)
WHERE feed = 'employee' AND verdict = 'loaded'
