-- Every staged shift with its readable moments and the rules it violates on its own.
-- uses: staged_shifts
WITH layout AS (
    SELECT '^(\d{1,2}\.\d{2}\.\d{4}) +((?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d)(?:[.,](\d+))?$'
        AS pattern
), parts AS (
    SELECT
        staged_shifts.*,
        regexp_replace(concat(start_date, ' ', start_time), pattern, '\1 \2|\3') AS start_text,
        regexp_replace(concat(stop_date, ' ', stop_time), pattern, '\1 \2|\3') AS stop_text,
        regexp_matches(concat(start_date, ' ', start_time), pattern)
            AND start_text NOT LIKE '%.0000 %' AS start_fits,
        regexp_matches(concat(stop_date, ' ', stop_time), pattern)
            AND stop_text NOT LIKE '%.0000 %' AS stop_fits
    FROM staged_shifts, layout
), moments AS (
    SELECT
        * EXCLUDE (start_text, stop_text, start_fits, stop_fits),
        if(start_fits, try_strptime(split_part(start_text, '|', 1), '%d.%m.%Y %H:%M:%S'), NULL)
            AS start_ts,
        if(stop_fits, try_strptime(split_part(stop_text, '|', 1), '%d.%m.%Y %H:%M:%S'), NULL)
            AS stop_ts,
        rpad(if(start_ts IS NULL, '', split_part(start_text, '|', 2)), 9, '0') AS start_fraction,
        rpad(if(stop_ts IS NULL, '', split_part(stop_text, '|', 2)), 9, '0') AS stop_fraction
    FROM parts
)
SELECT
    *,
    date_trunc('month', start_ts)::DATE AS month_start,
    date_diff('second', start_ts, stop_ts) AS seconds,
    greatest(seconds - 28800, 0) AS overtime,
    list_filter([
        CASE WHEN id < 0 THEN 'W1' END,
        CASE WHEN employee_id < 0 THEN 'W2' END,
        CASE WHEN start_ts IS NULL THEN 'W3' END,
        CASE WHEN stop_ts IS NULL THEN 'W4' END,
        CASE WHEN (coalesce(start_ts, TIMESTAMP '0001-01-01'), start_fraction)
            > (coalesce(stop_ts, TIMESTAMP '0001-01-01'), stop_fraction) THEN 'W5' END
    ], lambda code: code IS NOT NULL) AS codes
FROM moments
