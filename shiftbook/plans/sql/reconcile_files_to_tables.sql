-- uses: import_employee_files as staged_employees, import_worktime_files as staged_shifts
-- uses: cleanse_staging
WITH delivered AS (
    SELECT *, if(faulty_at IS NULL, ids[1], NULL) AS record_id
    FROM data_lines JOIN file_admission_report USING (feed, file_id)
)
SELECT
    d.feed, d.file_id, d.line_no, d.record_id,
    CASE
        WHEN d.faulty_at IS NOT NULL THEN 'malformed'
        WHEN d.verdict = 'loaded' THEN if(accepted, 'clean', 'rejected')
        WHEN s.record_id IS NULL THEN 'lost'
        WHEN s.ids = d.ids AND s.texts = d.texts THEN 'duplicate'
        ELSE 'conflict'
    END AS fate,
    rules
FROM delivered d
LEFT JOIN delivered s ON s.verdict = 'loaded' AND s.feed = d.feed AND s.record_id = d.record_id
LEFT JOIN cleanse_staging c ON c.entity = d.feed AND c.record_id = d.record_id
