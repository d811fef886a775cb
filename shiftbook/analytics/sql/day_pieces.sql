-- The part of every shift that lies on each date it reaches.
-- uses: worked_shifts
SELECT
    *,
    greatest(start_ts, midnight) AS piece_start,
    least(stop_ts, midnight + INTERVAL 1 DAY) AS piece_stop
FROM (
    SELECT *, unnest(range(start_date::TIMESTAMP, stop_ts, INTERVAL 1 DAY)) AS midnight
    FROM worked_shifts
    WHERE seconds > 0
)
