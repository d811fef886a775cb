-- uses: shift_lines as staged_shifts, checked_shift_rows
WITH latest AS (
    SELECT *
    FROM checked_shift_rows, unnest([false, true]) AS views(is_final)
    WHERE is_final OR received_at < TIMESTAMP '2023-02-10'
    QUALIFY row_number() OVER (PARTITION BY is_final, id ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT
    employee_id,
    count(*) FILTER (NOT is_final) AS close_shifts,
    sum(if(is_final, 0, seconds))::BIGINT AS close_seconds,
    count(*) FILTER (is_final) AS final_shifts,
    sum(if(is_final, seconds, 0))::BIGINT AS final_seconds,
    final_seconds - close_seconds AS adjustment_seconds
FROM latest
WHERE codes = [] AND month_start = DATE '2023-01-01'
GROUP BY employee_id
