-- The seconds that every shift covers of each clock hour it reaches.
-- uses: worked_shifts
SELECT
    *,
    epoch(least(stop_ts, hour_start + INTERVAL 1 HOUR) - greatest(start_ts, hour_start))::BIGINT
        AS covered
FROM (
    SELECT
        *,
        unnest(generate_series(date_trunc('hour', start_ts), stop_ts, INTERVAL 1 HOUR))
            AS hour_start
    FROM worked_shifts
)
