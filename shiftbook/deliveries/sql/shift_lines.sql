-- uses: data_lines
SELECT
    file_id, line_no, received_at, ids[1] AS id, ids[2] AS employee_id,
    texts[1] AS start_date, texts[2] AS start_time, texts[3] AS stop_date, texts[4] AS stop_time
FROM data_lines
WHERE feed = 'worktime' AND faulty_at IS NULL
