-- uses: timed_rows
WITH people AS (
    SELECT employee_id, list(DISTINCT month_start) AS worked
    FROM timed_rows
    WHERE employee_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY employee_id
), calendar AS (
    SELECT
        unnest(
            generate_series(min(list_min(worked)), max(list_max(worked)), INTERVAL 1 MONTH)
        )::DATE AS month_start
    FROM people
), states AS (
    SELECT
        month_start,
        list_contains(worked, month_start) AS is_active,
        list_contains(worked, (month_start - INTERVAL 1 MONTH)::DATE) AS was_active,
        list_min(worked) < month_start AS is_known
    FROM calendar, people
)
SELECT
    month_start,
    count(*) FILTER (is_active) AS active,
    count(*) FILTER (is_active AND NOT is_known) AS joined,
    count(*) FILTER (is_active AND was_active) AS stayed,
    count(*) FILTER (is_active AND is_known AND NOT was_active) AS returned,
    count(*) FILTER (was_active AND NOT is_active) AS dropped
FROM states
GROUP BY month_start
