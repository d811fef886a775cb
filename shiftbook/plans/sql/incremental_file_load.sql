-- uses: inspected_files
WITH files AS (
    SELECT *
    FROM inspected_files
    JOIN (
        SELECT file_id, if(min(received_at) < TIMESTAMP '2023-02-01', 1, 2) AS run_no
        FROM worktime_lines GROUP BY file_id
    ) USING (file_id)
    WHERE feed = 'worktime'
), claims AS (
    SELECT run_no, file_id, unnest(its_keys) AS id FROM files WHERE is_sound
), beaten_in_run AS (
    SELECT later.file_id
    FROM claims later JOIN claims earlier USING (run_no, id)
    WHERE earlier.file_id < later.file_id
), beaten AS (
    SELECT * FROM beaten_in_run
    UNION
    SELECT later.file_id
    FROM claims later JOIN claims staged USING (id)
    WHERE staged.run_no < later.run_no AND staged.file_id NOT IN (SELECT * FROM beaten_in_run)
), outcomes AS (
    SELECT *, is_sound AND file_id NOT IN (SELECT * FROM beaten) AS loads FROM files
)
SELECT
    run_no,
    count(file_id) AS files_read,
    count(*) FILTER (loads) AS files_loaded,
    sum(if(loads, data_lines, 0))::BIGINT AS rows_added,
    sum(rows_added) OVER (ORDER BY run_no)::BIGINT AS rows_after
FROM unnest([1, 2, 3]) AS runs(run_no)
LEFT JOIN outcomes USING (run_no)
GROUP BY run_no
