SELECT change_id, issue_key, field,
       ifnull(from_status, '') AS from_status,
       ifnull(to_status, '') AS to_status,
       strftime(changelog.changed_at, '%Y-%m-%dT%H:%M:%SZ') AS changed_at,
       strftime(changelog.changed_at, '%Y-%m') AS changed_month
FROM changelog
