SELECT * REPLACE (
    strftime(start_date, '%-d.%m.%Y') AS start_date, strftime(stop_date, '%-d.%m.%Y') AS stop_date
)
FROM stored_worktimes
