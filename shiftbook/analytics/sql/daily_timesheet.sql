-- uses: day_pieces
SELECT
    employee_id, midnight::DATE AS work_date,
    count(*) AS shift_count,
    sum(date_diff('second', piece_start, piece_stop))::BIGINT AS seconds,
    sum(if(start_ts < midnight, date_diff('second', piece_start, piece_stop), 0))::BIGINT
        AS carried_seconds,
    min(piece_start) AS first_in,
    max(piece_stop) AS last_out
FROM day_pieces
GROUP BY employee_id, midnight
