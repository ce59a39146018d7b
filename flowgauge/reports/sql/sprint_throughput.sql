SELECT sprint, squad,
       count(cycle_time_hours) AS completed,
       round(avg(is_rework * 1000)) / 10 AS rework_pct
FROM {{delivery_model}}
GROUP BY ALL
