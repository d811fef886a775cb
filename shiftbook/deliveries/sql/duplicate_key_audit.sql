-- uses: data_lines
SELECT
    feed, ids[1] AS record_id,
    count(*) AS line_count,
    count(DISTINCT file_id) AS file_count,
    count(DISTINCT (ids, texts)) AS version_count,
    min(file_id) AS first_file_id,
    max(file_id) AS last_file_id
FROM data_lines
WHERE faulty_at IS NULL
GROUP BY ALL
HAVING count(*) > 1
