SELECT issue_key, count(DISTINCT incident_id) AS incidents
FROM issues LEFT JOIN incidents ON caused_by = issue_key
GROUP BY issue_key
