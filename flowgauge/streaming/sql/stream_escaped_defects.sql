SELECT DISTINCT incident_id, change_id, issue_key, priority AS severity, changed_at AS done_at,
       opened_at, date_diff('microsecond', changed_at, opened_at) / 3600e6 AS hours_to_incident
FROM incidents JOIN {{status_rows}} ON caused_by = issue_key
WHERE to_status = 'Done' AND opened_at BETWEEN changed_at AND changed_at + INTERVAL 168 HOUR
