-- uses: validation_error_log
SELECT id, 'clean' AS outcome, employee_id, start_ts, stop_ts, NULL AS message
FROM checked_shifts
WHERE codes = []
UNION ALL
SELECT s.id, rule_id, employee_id, NULL, NULL, message
FROM validation_error_log JOIN checked_shifts s ON s.id = record_id
WHERE rule_id NOT LIKE 'E_'
