-- uses: clean_worktimes
SELECT
    n.*,
    CASE
        WHEN s.id IS NULL THEN 'inserted'
        WHEN n IS NOT DISTINCT FROM s THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM clean_worktimes n LEFT JOIN stored_worktimes s ON s.id = n.id
UNION ALL
SELECT *, 'kept' FROM stored_worktimes ANTI JOIN clean_worktimes USING (id)
