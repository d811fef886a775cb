SELECT * FROM temp_worktimes
