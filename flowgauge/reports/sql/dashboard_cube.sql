SELECT grouping(squad) = 1 AS all_squads,
       grouping(sprint) = 1 AS all_sprints,
       grouping(bucket) = 1 AS all_buckets,
       squad, sprint, bucket,
       count(*) AS tickets,
       count(cycle_time_hours) AS completed,
       round(avg(round(cycle_time_hours * 10))) / 10 AS avg_cycle_hours,
       round(avg(is_rework * 1000)) / 10 AS rework_pct
FROM (
    SELECT *, if(is_priority = 'Yes', 'Priority projects', 'Non-priority') AS bucket
    FROM {{delivery_model}}
)
GROUP BY CUBE (squad, sprint, bucket)
HAVING tickets > 0
