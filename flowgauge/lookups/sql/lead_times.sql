SELECT issue_key, open_hours AS lead_hours FROM {{sql_function_hours}}
