-- uses: checked_employees
SELECT
    employee_id, full_name,
    nullif(trim(regexp_replace(composed, '\P{L}+', ' ', 'g'), ' '), '') AS proposed_name,
    (SELECT count(*) FROM temp_worktimes w WHERE w.employee_id = e.employee_id) AS blocked_rows
FROM (
    -- nfc_normalize would stop at a NUL, which becomes a space in the end anyway.
    SELECT *, nfc_normalize(replace(full_name, chr(0), ' ')) AS composed FROM checked_employees
) e
WHERE employee_id >= 0 AND list_contains(codes, 'E3')
