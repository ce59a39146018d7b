SELECT * REPLACE (nullif(issue_key, '') AS issue_key) FROM {{cycle_time}}
