SELECT change_id, issue_key, entered_at, entered_at + INTERVAL 48 HOUR AS due_at, left_at
FROM {{distinct_visits}}
WHERE status = 'In Review' AND coalesce(left_at, (SELECT max(changed_at) FROM changelog)) > due_at
