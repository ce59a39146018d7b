SELECT * REPLACE (coalesce(is_rework, 0) AS is_rework)
FROM issues
LEFT JOIN {{ticket_milestones}} USING (issue_key)
