-- uses: shift_lines
SELECT * EXCLUDE (received_at) FROM shift_lines
