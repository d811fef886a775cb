-- The data lines of both feeds as fields. An id that does not convert is null.
-- uses: all_lines
WITH split AS (
    SELECT
        *,
        if(feed = 'employee', 2, 6) AS width,
        if(feed = 'employee', 1, 2) AS id_count,
        string_split(raw_line, ';') AS parts,
        list_append(
            list_resize(parts, width - 1, ''), coalesce(array_to_string(parts[width:], ';'), '')
        ) AS fields
    FROM all_lines
    WHERE line_no <> 1 AND trim(raw_line, ' ') <> ''
), typed AS (
    SELECT
        feed, file_id, line_no, received_at, raw_line,
        list_transform(fields[:id_count], lambda field: CASE
            WHEN regexp_full_match(field, ' *') THEN 0
            WHEN regexp_full_match(field, ' *[+-]?\d+ *') THEN TRY_CAST(field AS INTEGER)::BIGINT
        END) AS ids,
        fields[id_count + 1:] AS texts
    FROM split
)
SELECT
    *,
    list_position(
        list_transform(ids, lambda id: id IS NULL)
            || list_transform(texts, lambda field: length(field) > 255),
        true
    ) AS faulty_at
FROM typed
