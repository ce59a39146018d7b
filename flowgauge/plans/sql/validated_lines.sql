-- The five sources' data lines, with their fields as v (empty as null), their times and a reason
-- if they are rejected. A time is real if it survives being parsed and written again.
WITH layouts(source_name, width) AS (
         VALUES ('issues', 10), ('changelog', 5), ('sprints', 3), ('incidents', 4), ('projects', 5)
     ),
     lines AS (
         SELECT *,
                [nullif(cell, '') FOR cell IN f] AS v,
                CASE source_name WHEN 'issues' THEN if(f[7] = '', f[6:6], f[6:7])
                                 WHEN 'changelog' THEN f[5:5]
                                 WHEN 'sprints' THEN f[2:3]
                                 ELSE [] END AS written,
                [regexp_replace(cell, 'Z$', '') FOR cell IN written] AS bare,
                [try_strptime(cell, '%Y-%m-%dT%H:%M:%S') FOR cell IN bare] AS times
         FROM {{export_fields}} JOIN layouts USING (source_name)
     )
SELECT line_id, source_name, file_name, line_no, v, times,
       CASE WHEN len(f) IS DISTINCT FROM width THEN 'shape'
            WHEN v[1] IS NULL THEN 'key'
            WHEN [strftime(t, '%Y-%m-%dT%H:%M:%S') FOR t IN times IF year(t) > 0] <> bare
                 THEN 'time'
            WHEN source_name = 'issues' AND v[5] IS NOT NULL
                 AND (NOT regexp_full_match(v[5], '-?[0-9]+') OR TRY_CAST(v[5] AS INT) IS NULL)
                 THEN 'points' END AS reason
FROM lines
