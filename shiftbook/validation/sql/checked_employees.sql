-- Every staged employee with the list of rules it violates.
-- uses: staged_employees
SELECT
    *,
    list_filter([
        CASE WHEN employee_id < 0 THEN 'E1' END,
        CASE WHEN coalesce(full_name, '') = '' THEN 'E2' END,
        CASE WHEN regexp_matches(full_name, '[^\p{L}\p{Z}\t-\r\x{85}]') THEN 'E3' END
    ], lambda code: code IS NOT NULL) AS codes
FROM staged_employees
