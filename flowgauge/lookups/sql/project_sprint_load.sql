SELECT project_key, sprint,
       count(DISTINCT issue_key) AS tickets,
       nullif(count(DISTINCT incident_id), 0) AS incidents
FROM issues
JOIN {{key_prefixes}} USING (issue_key)
LEFT JOIN incidents USING (project_key, sprint)
GROUP BY ALL
