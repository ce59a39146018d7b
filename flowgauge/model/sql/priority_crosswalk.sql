SELECT issue_key, project_key, is_priority
FROM {{key_prefixes}}
LEFT JOIN projects USING (project_key)
