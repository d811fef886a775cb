-- uses: stored_roster as staged_employees, stored_shifts_as_delivered as staged_shifts
-- uses: validation_error_log
SELECT if(rule_id LIKE 'E_', 'employee', 'worktime') AS entity, record_id, rule_id, message
FROM validation_error_log
