-- uses: data_lines
SELECT file_id, line_no, received_at, ids[1] AS employee_id, texts[1] AS full_name
FROM data_lines
WHERE feed = 'employee' AND faulty_at IS NULL
