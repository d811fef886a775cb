-- uses: inspected_files
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY file_id) AS turn FROM inspected_files
), turns(feed, turn, verdict, stored_keys) AS (
    SELECT DISTINCT feed, 0::BIGINT, '', []::BIGINT[] FROM queue
    UNION ALL
    SELECT
        q.feed, q.turn,
        CASE
            WHEN malformed_line IS NOT NULL THEN 'malformed'
            WHEN repeated_key IS NOT NULL THEN 'repeated_key'
            WHEN list_has_any(stored_keys, its_keys) THEN 'key_taken'
            ELSE 'loaded'
        END AS outcome,
        if(outcome = 'loaded', stored_keys || its_keys, stored_keys)
    FROM turns t JOIN queue q ON q.feed = t.feed AND q.turn = t.turn + 1
)
SELECT feed, file_id, verdict, data_lines, len(stored_keys) AS rows_after
FROM turns JOIN queue USING (feed, turn)
