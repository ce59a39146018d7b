-- Means are taken over whole tenths, so that an exact half stays one and is rounded away from zero.
SELECT squad,
       count(*) AS tickets,
       round(avg(round(cycle_time_hours * 10))) / 10 AS avg_cycle_hours,
       count(cycle_time_hours) AS completed,
       round(avg(is_rework * 1000)) / 10 AS rework_pct,
       row_number() OVER (ORDER BY avg_cycle_hours DESC NULLS LAST, squad NULLS FIRST) AS row_no
FROM {{delivery_model}}
GROUP BY squad
