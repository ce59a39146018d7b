SELECT count(DISTINCT issue_key) AS finished_tickets FROM {{status_rows}} WHERE to_status = 'Done'
