WITH earlier AS (SELECT *, 1 AS run FROM {{published_rows}}),
     later AS (
         WITH updated AS (SELECT * EXCLUDE (outcome, updated_at) FROM {{issue_upsert}})
         SELECT * FROM (
             WITH issues AS (SELECT * FROM updated) SELECT *, 2 AS run FROM {{published_rows}}
         )
     ),
     -- The second run is stopped if a project is listed twice for one of its tickets.
     doubled AS (
         SELECT issue_key
         FROM {{issue_upsert}} JOIN projects ON split_part(issue_key, '-', 1) = project_key
         GROUP BY issue_key
         HAVING count(*) > 1
     )
SELECT extract_name, row_text,
       count(*) FILTER (run = 1) AS n_before,
       count(*) FILTER (run = 2) AS n_after
FROM (SELECT * FROM earlier UNION ALL SELECT * FROM later)
WHERE NOT EXISTS (SELECT * FROM doubled)
GROUP BY extract_name, row_text
HAVING n_before <> n_after
