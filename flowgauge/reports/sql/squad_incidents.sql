-- Distinct incidents per sprint on the projects listed for each squad.
SELECT sprint, squad, count(DISTINCT incident_id) AS incidents
FROM incidents JOIN squad_projects USING (project_key)
GROUP BY ALL
