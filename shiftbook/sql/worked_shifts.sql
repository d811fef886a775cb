-- uses: timed_rows
SELECT * FROM timed_rows WHERE employee_id IS NOT NULL AND seconds >= 0
