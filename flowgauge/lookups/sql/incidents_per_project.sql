SELECT project_id, project_name, count(DISTINCT incident_id) AS incidents
FROM incidents JOIN projects USING (project_key)
GROUP BY ALL
