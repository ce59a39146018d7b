WITH finished AS (
         SELECT *, done_at::DATE AS done_on FROM {{ticket_facts}} WHERE cycle_time_hours IS NOT NULL
     ),
     days AS (
         SELECT squad,
                unnest(generate_series(min(done_on), max(done_on), INTERVAL 1 DAY))::DATE
                    AS trend_date
         FROM finished
         GROUP BY squad
     )
SELECT d.squad, trend_date,
       count(done_on) AS completed,
       avg(cycle_time_hours) AS avg_cycle_hours,
       avg(is_rework) AS rework_share
FROM days d
LEFT JOIN finished f ON f.squad IS NOT DISTINCT FROM d.squad
                    AND done_on BETWEEN trend_date - 27 AND trend_date
GROUP BY ALL
