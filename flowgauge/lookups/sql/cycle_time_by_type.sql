SELECT issue_type,
       count(cycle_time_hours) AS completed,
       round(avg(round(cycle_time_hours * 10))) / 10 AS avg_cycle_hours
FROM {{ticket_facts}}
GROUP BY issue_type
