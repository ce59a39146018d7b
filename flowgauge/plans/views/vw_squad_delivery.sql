-- The view that dashboards read. It scans the log once and the tickets once.
SELECT issue_key, squad, sprint, issue_type, assignee_id,
       cycle_time_hours, zeroifnull(is_rework) AS is_rework, is_priority
FROM ${schema}issues
LEFT JOIN ($milestones) USING (issue_key)
LEFT JOIN ${schema}projects ON $project_key = project_key
