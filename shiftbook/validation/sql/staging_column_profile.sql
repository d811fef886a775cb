WITH cells AS (
    SELECT 'temp_employees' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM temp_employees)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'temp_worktimes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM temp_worktimes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
), staging_columns AS (
    SELECT 'temp_employees' AS table_name, column_name FROM (DESCRIBE temp_employees)
    UNION ALL
    SELECT 'temp_worktimes', column_name FROM (DESCRIBE temp_worktimes)
)
SELECT
    table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
    count(value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM staging_columns
LEFT JOIN counts USING (table_name, column_name)
GROUP BY ALL
