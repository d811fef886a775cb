-- uses: checked_shift_rows
WITH ends AS (
    SELECT
        id, employee_id,
        unnest(['start', 'stop']) AS side,
        trim(unnest([start_date, stop_date]), ' ') AS date_text,
        trim(unnest([start_time, stop_time]), ' ') AS time_text
    FROM checked_shift_rows
    WHERE list_has_any(codes, ['W3', 'W4', 'W5'])
), readings AS (
    SELECT
        *,
        CASE
            WHEN contains(date_text, '0000') THEN NULL
            WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(date_text, '%Y-%m-%d')
            WHEN regexp_full_match(date_text, '\d{1,2}[./]\d{1,2}[./]\d{4}')
                THEN try_strptime(replace(date_text, '/', '.'), '%d.%m.%Y')
        END AS midnight,
        CASE
            WHEN time_text = '24:00:00' THEN midnight + INTERVAL 1 DAY
            WHEN regexp_full_match(time_text, '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d([.,]\d+)?)?')
                THEN midnight::DATE + TRY_CAST(regexp_replace(time_text, '[.,].*', '') AS TIME)
        END AS moment
    FROM ends
), proposals AS (
    SELECT
        id, a.employee_id, a.moment AS new_start,
        b.moment + to_days(if(a.midnight = b.midnight AND b.moment < a.moment, 1, 0)) AS new_stop
    FROM readings a JOIN readings b USING (id)
    WHERE a.side = 'start' AND b.side = 'stop'
)
SELECT
    id, employee_id,
    coalesce(new_stop BETWEEN new_start AND new_start + INTERVAL 14 HOUR, false) AS repaired,
    if(repaired, new_start, NULL) AS start_ts,
    if(repaired, new_stop, NULL) AS stop_ts
FROM proposals
