-- uses: shift_lines as staged_shifts, checked_shift_rows
WITH first_lines AS (
    SELECT *, received_at::DATE - stop_ts::DATE AS lag_days
    FROM checked_shift_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, line_no) = 1
)
SELECT
    month_start,
    count(*) AS shift_count,
    count(*) FILTER (lag_days > 14) AS late_count,
    list(lag_days ORDER BY lag_days)[(count(*) + 1) // 2]::INTEGER AS median_lag_days,
    max(lag_days)::INTEGER AS max_lag_days
FROM first_lines
WHERE codes = []
GROUP BY month_start
