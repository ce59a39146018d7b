-- Clock hours from the first start to the first completion, for tickets that were ever done.
SELECT issue_key, started_at, done_at, cycle_time_hours
FROM ($milestones)
WHERE done_at IS NOT NULL
