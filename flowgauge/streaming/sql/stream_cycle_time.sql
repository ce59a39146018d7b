SELECT issue_key, started_at, done_at, cycle_time_hours, is_rework, last_status
FROM {{ticket_milestones}}
