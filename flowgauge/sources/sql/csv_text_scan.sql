SELECT f[1] AS issue_key, f[2] AS issue_type, f[3] AS current_status, f[4] AS priority,
       f[5] AS story_points, f[6] AS created, f[7] AS resolved, f[8] AS assignee_id,
       f[9] AS sprint, f[10] AS squad
FROM {{export_fields}}
WHERE source_name = 'issues' AND len(f) = 10
