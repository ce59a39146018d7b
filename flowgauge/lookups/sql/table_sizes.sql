SELECT 'issues' AS table_name, count(*) AS n_rows FROM issues
UNION ALL SELECT 'changelog', count(*) FROM changelog
UNION ALL SELECT 'sprints', count(*) FROM sprints
UNION ALL SELECT 'incidents', count(*) FROM incidents
UNION ALL SELECT 'projects', count(*) FROM projects
