SELECT issue_key, entered_at AS changed_at, change_id, status AS to_status,
       left_at AS next_changed_at,
       lead(status) OVER (PARTITION BY issue_key ORDER BY step_no) AS next_to_status
FROM {{distinct_visits}}
