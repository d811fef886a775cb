-- uses: checked_shifts
WITH tests AS (
    SELECT unnest(['E1', 'E2', 'E3']) AS rule_id, codes FROM checked_employees
    UNION ALL
    SELECT unnest(['W1', 'W2', 'W3', 'W4', 'W5']), codes FROM checked_shifts
    UNION ALL
    SELECT 'R1', codes FROM checked_shifts WHERE codes = [] OR codes = ['R1']
)
SELECT
    rule_id,
    count(codes) AS checked_rows,
    count(*) FILTER (list_contains(codes, rule_id)) AS violations,
    count(*) FILTER (codes = [rule_id]) AS sole_violations,
    violations / nullif(checked_rows, 0) AS rate
FROM unnest(['E1', 'E2', 'E3', 'W1', 'W2', 'W3', 'W4', 'W5', 'R1']) AS rules(rule_id)
LEFT JOIN tests USING (rule_id)
GROUP BY rule_id
