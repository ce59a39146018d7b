WITH squads AS (
         SELECT squad,
                count(*) / count(DISTINCT sprint) AS completed_per_sprint,
                sum(round(cycle_time_hours * 10)) / (10 * count(*)) AS avg_cycle_hours
         FROM {{ticket_facts}}
         WHERE cycle_time_hours IS NOT NULL AND squad IS NOT NULL AND sprint IS NOT NULL
         GROUP BY squad
     ),
     judged AS (
         SELECT *,
                completed_per_sprint > median(completed_per_sprint) OVER () AS busy,
                avg_cycle_hours < median(avg_cycle_hours) OVER () AS fast
         FROM squads
     )
SELECT * EXCLUDE (busy, fast),
       CASE WHEN fast AND busy THEN 'fast and busy' WHEN fast THEN 'fast' WHEN busy THEN 'busy'
            ELSE 'neither' END AS verdict
FROM judged
