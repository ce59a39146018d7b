SELECT issue_key, min(changed_at) FILTER (to_status = 'In Review') AS first_review_at
FROM {{status_rows}}
GROUP BY issue_key
