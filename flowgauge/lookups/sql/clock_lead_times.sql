SELECT issue_key, date_diff('hour', created, resolved) AS lead_hours FROM issues
