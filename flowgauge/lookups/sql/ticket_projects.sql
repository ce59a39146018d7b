SELECT issue_key, squad, project_key, project_name, status
FROM issues JOIN {{key_prefixes}} USING (issue_key) LEFT JOIN projects USING (project_key)
