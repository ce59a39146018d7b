SELECT sprint,
       incidents.project_key AS incident_project_key,
       min(projects.project_key) AS project_key,
       min(project_name) AS squad_proj,
       count(*) AS incidents
FROM incidents LEFT JOIN projects USING (project_key)
GROUP BY ALL
