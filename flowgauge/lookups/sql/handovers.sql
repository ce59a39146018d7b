SELECT change_id, issue_key, from_status AS from_assignee, to_status AS to_assignee, changed_at
FROM changelog
WHERE field = 'assignee'
