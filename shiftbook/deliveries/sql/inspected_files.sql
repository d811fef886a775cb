-- uses: all_lines, data_lines
SELECT
    feed, file_id,
    count(line_no) AS data_lines,
    min(line_no) FILTER (faulty_at IS NOT NULL) AS malformed_line,
    min(ids[1]) FILTER (copies > 1) AS repeated_key,
    malformed_line IS NULL AND repeated_key IS NULL AS is_sound,
    coalesce(list(ids[1]) FILTER (line_no IS NOT NULL), []) AS its_keys
FROM (SELECT DISTINCT feed, file_id FROM all_lines)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY feed, file_id, ids[1]) AS copies FROM data_lines
) USING (feed, file_id)
GROUP BY feed, file_id
