SELECT priority_only,
       round(avg(round(cycle_time_hours * 10))) / 10 AS avg_cycle_hours,
       count(cycle_time_hours) AS completed,
       round(avg(is_rework * 1000)) / 10 AS rework_pct
FROM (VALUES (false), (true)) tiles(priority_only)
LEFT JOIN {{delivery_model}} ON NOT priority_only OR is_priority = 'Yes'
GROUP BY priority_only
