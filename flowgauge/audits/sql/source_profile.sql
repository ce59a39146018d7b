WITH declared AS (
         SELECT 'issues' AS table_name, * FROM (DESCRIBE issues)
         UNION ALL SELECT 'changelog', * FROM (DESCRIBE changelog)
         UNION ALL SELECT 'sprints', * FROM (DESCRIBE sprints)
         UNION ALL SELECT 'incidents', * FROM (DESCRIBE incidents)
         UNION ALL SELECT 'projects', * FROM (DESCRIBE projects)
     ),
     -- Each value is wrapped in a list, so that unpivoting keeps the nulls.
     wrapped AS (
         SELECT 'issues' AS table_name, [COLUMNS(*)::VARCHAR] FROM issues
         UNION ALL BY NAME SELECT 'changelog' AS table_name, [COLUMNS(*)::VARCHAR] FROM changelog
         UNION ALL BY NAME SELECT 'sprints' AS table_name, [COLUMNS(*)::VARCHAR] FROM sprints
         UNION ALL BY NAME SELECT 'incidents' AS table_name, [COLUMNS(*)::VARCHAR] FROM incidents
         UNION ALL BY NAME SELECT 'projects' AS table_name, [COLUMNS(*)::VARCHAR] FROM projects
     ),
     counts AS (
         SELECT table_name, column_name, cell[1] AS content, count(*) AS n
         FROM (UNPIVOT wrapped ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell)
         GROUP BY ALL
     )
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (content IS NULL), 0)::BIGINT AS n_nulls,
       count(content) AS n_distinct,
       max(if(content IS NULL, 0, n)) AS top_count,
       n_nulls = 0 AND top_count <= 1 AS is_unique,
       (max(length(content)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM declared LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name
