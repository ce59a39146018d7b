SELECT issue_key, started_at, done_at, cycle_time_hours
FROM {{ticket_milestones}}
WHERE done_at IS NOT NULL
