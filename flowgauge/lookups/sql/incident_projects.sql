SELECT incident_id, project_key, project_name, is_priority
FROM incidents LEFT JOIN projects USING (project_key)
