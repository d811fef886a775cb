-- uses: shift_lines as staged_shifts, checked_shift_rows
WITH outcomes AS (
    SELECT received_at, if(codes = [], 'valid', 'invalid') AS outcome FROM checked_shift_rows
    UNION ALL
    SELECT received_at, 'malformed'
    FROM data_lines
    WHERE feed = 'worktime' AND faulty_at IS NOT NULL
)
SELECT
    (received_at::DATE - age::INTEGER)::TIMESTAMP AS window_start,
    count(*) AS data_lines,
    count(*) FILTER (outcome = 'malformed') AS malformed_lines,
    count(*) FILTER (outcome = 'invalid') AS invalid_lines,
    (malformed_lines + invalid_lines) / count(*) AS fault_rate
FROM outcomes, range(7) AS ages(age)
GROUP BY window_start
