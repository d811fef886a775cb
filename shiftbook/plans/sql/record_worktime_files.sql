-- A restored file is named by its id in hex. It always has a header, read without byte-order mark.
WITH files AS (
    SELECT
        file_id AS archived_id,
        max(received_at) AS arrival,
        row_number() OVER (ORDER BY arrival, file_id) AS turn,
        regexp_replace(max(if(line_no = 1, raw_line, '')), '^\x{FEFF}', '') AS header
    FROM worktime_lines
    GROUP BY file_id
), contents AS (
    SELECT archived_id, NULL AS place, header AS content FROM files
    UNION ALL
    SELECT file_id, line_no, raw_line FROM worktime_lines WHERE line_no <> 1
)
SELECT
    turn AS file_id,
    row_number() OVER (PARTITION BY archived_id ORDER BY place NULLS FIRST) AS line_no,
    arrival AS received_at,
    content AS raw_line,
    'file=' || lpad(hex((archived_id::HUGEINT + 9223372036854775808)::UBIGINT), 16, '0')
        AS file_name
FROM contents JOIN files USING (archived_id)
