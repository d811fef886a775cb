-- uses: hour_pieces
SELECT
    employee_id, month_start,
    sum(if(is_weekday AND is_day, covered, 0))::BIGINT AS weekday_day_seconds,
    sum(if(is_weekday AND NOT is_day, covered, 0))::BIGINT AS weekday_night_seconds,
    sum(if(NOT is_weekday AND is_day, covered, 0))::BIGINT AS weekend_day_seconds,
    sum(if(NOT is_weekday AND NOT is_day, covered, 0))::BIGINT AS weekend_night_seconds
FROM (
    SELECT *, isodow(hour_start) <= 5 AS is_weekday, hour(hour_start) BETWEEN 6 AND 21 AS is_day
    FROM hour_pieces
)
GROUP BY ALL
