-- uses: inspected_files
WITH claims AS (
    SELECT feed, file_id, unnest(its_keys) AS id FROM inspected_files WHERE is_sound
), clashes AS (
    SELECT feed, later.file_id, min(id) AS taken_key
    FROM claims later JOIN claims earlier USING (feed, id)
    WHERE earlier.file_id < later.file_id
    GROUP BY ALL
)
SELECT
    feed, file_id,
    CASE
        WHEN malformed_line IS NOT NULL THEN 'malformed'
        WHEN repeated_key IS NOT NULL THEN 'repeated_key'
        WHEN taken_key IS NOT NULL THEN 'key_taken'
        ELSE 'loaded'
    END AS verdict,
    data_lines,
    coalesce(
        'line ' || malformed_line || ' is malformed',
        'key ' || repeated_key || ' is repeated',
        'key ' || taken_key || ' was delivered before'
    ) AS reason
FROM inspected_files LEFT JOIN clashes USING (feed, file_id)
