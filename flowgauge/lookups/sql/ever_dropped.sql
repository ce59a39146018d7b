SELECT issue_key, max(if(to_status IN ('Dismissed', 'Cancelled'), 1, 0)) AS was_dropped
FROM {{status_rows}}
GROUP BY issue_key
