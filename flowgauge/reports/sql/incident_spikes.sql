WITH counts AS (
    SELECT project_key, sprint, starts_at,
           (
               SELECT count(DISTINCT incident_id)
               FROM incidents i
               WHERE i.project_key = p.project_key AND i.sprint = s.sprint
           ) AS incidents
    FROM (SELECT DISTINCT project_key FROM incidents WHERE project_key IS NOT NULL) p, sprints s
)
SELECT project_key, sprint, incidents,
       avg(incidents) OVER (
           PARTITION BY project_key ORDER BY starts_at, sprint
           ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
       ) AS baseline,
       coalesce(incidents >= 3 AND incidents > 2 * baseline, false) AS is_spike
FROM counts
