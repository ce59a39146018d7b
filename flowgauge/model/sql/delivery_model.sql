SELECT issue_key, squad, sprint, issue_type, assignee_id, cycle_time_hours, is_rework, is_priority
FROM {{ticket_facts}}
JOIN {{priority_crosswalk}} USING (issue_key)
