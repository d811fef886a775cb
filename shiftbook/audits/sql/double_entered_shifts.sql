-- uses: worked_shifts
SELECT id, employee_id, min(id) OVER same AS kept_id, count(*) OVER same AS copies, seconds
FROM worked_shifts
WINDOW same AS (PARTITION BY employee_id, start_ts, stop_ts)
QUALIFY id <> kept_id
