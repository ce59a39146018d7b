-- The portfolio's flag for the ticket's key prefix. A project listed twice doubles its tickets.
SELECT issue_key, project_key, is_priority
FROM (SELECT issue_key, $project_key AS project_key FROM ${schema}issues)
LEFT JOIN ${schema}projects USING (project_key)
