SELECT if(is_priority = 'Yes', 'Priority projects', 'Non-priority') AS bucket,
       count(*) AS tickets,
       round(avg(round(cycle_time_hours * 10))) / 10 AS avg_cycle_hours,
       row_number() OVER (ORDER BY avg_cycle_hours, bucket) AS row_no
FROM {{delivery_model}}
WHERE cycle_time_hours IS NOT NULL
GROUP BY bucket
