SELECT change_id, issue_key, status, entered_at, left_at,
       printf('%.1f', hours)::DOUBLE AS hours_in_status
FROM {{distinct_visits}}
WHERE left_at IS NOT NULL
