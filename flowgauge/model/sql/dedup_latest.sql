SELECT issue_key, issue_type, current_status, priority, story_points, created, resolved,
       assignee_id, sprint, squad, is_deleted, update_id, updated_at,
       count(*) OVER (PARTITION BY issue_key) AS n_versions
FROM (SELECT DISTINCT * FROM issue_updates)
QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY updated_at DESC, update_id DESC) = 1
