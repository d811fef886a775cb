-- The number running can only rise where a piece starts, so those seconds are all counted.
-- uses: day_pieces
WITH counts AS (
    SELECT midnight, moment, count(*) AS running
    FROM (SELECT DISTINCT midnight, piece_start AS moment FROM day_pieces)
    JOIN day_pieces USING (midnight)
    WHERE piece_start <= moment AND moment < piece_stop
    GROUP BY ALL
)
SELECT
    midnight::DATE AS work_date,
    max(running) AS peak_shifts,
    first(moment ORDER BY running DESC, moment) AS peak_at,
    max(if(moment = midnight, running, 0)) AS midnight_shifts
FROM counts
GROUP BY midnight
