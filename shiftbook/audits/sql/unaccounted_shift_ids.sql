WITH accounted AS (
    SELECT id FROM stored_worktimes
    UNION
    SELECT id FROM temp_worktimes
    UNION
    SELECT TRY_CAST(regexp_extract(message, '^WorkTime \(id: (\d{1,18})\);', 1) AS BIGINT)
    FROM stored_errors
)
SELECT lag(id) OVER (ORDER BY id) + 1 AS first_id, id - 1 AS last_id, id - first_id AS missing
FROM accounted
WHERE id >= 0
QUALIFY missing > 0
