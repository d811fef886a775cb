-- Every stored row with its wall-clock start and stop, its length and its overtime.
SELECT
    id, employee_id, start_date,
    date_trunc('month', start_date)::DATE AS month_start,
    CASE WHEN regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?')
        THEN start_date + TRY_CAST(start_time[:8] AS TIME) END AS start_ts,
    CASE WHEN regexp_full_match(stop_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?')
        THEN stop_date + TRY_CAST(stop_time[:8] AS TIME) END AS stop_ts,
    date_diff('second', start_ts, stop_ts) AS seconds,
    greatest(seconds - 28800, 0) AS overtime
FROM stored_worktimes
