-- uses: worked_shifts
SELECT
    level, period,
    count(*) AS shift_count,
    sum(seconds)::BIGINT AS seconds,
    sum(overtime)::BIGINT AS overtime_seconds,
    count(DISTINCT employee_id) AS employee_count,
    count(DISTINCT employee_id) FILTER (overtime > 0) AS overtime_employee_count
FROM (
    SELECT
        *,
        unnest(['month', 'quarter', 'year', 'all']) AS level,
        unnest([
            strftime(start_date, '%Y-%m'),
            strftime(start_date, '%Y-Q') || quarter(start_date),
            strftime(start_date, '%Y'),
            'all'
        ]) AS period
    FROM worked_shifts
)
GROUP BY level, period
