-- uses: checked_shifts
SELECT
    id, employee_id,
    start_ts::DATE AS start_date,
    replace(strftime(start_ts, '%H:%M:%S.') || start_fraction[:6], '.000000', '') AS start_time,
    stop_ts::DATE AS stop_date,
    replace(strftime(stop_ts, '%H:%M:%S.') || stop_fraction[:6], '.000000', '') AS stop_time
FROM checked_shifts
WHERE codes = []
