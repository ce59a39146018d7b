SELECT issue_key, cycle_time_hours, nullif(incidents, 0) AS incidents, assignee_name
FROM {{ticket_facts}}
JOIN {{incidents_per_ticket}} USING (issue_key)
LEFT JOIN assignees USING (assignee_id)
