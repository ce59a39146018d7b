SELECT project_key,
       count(cycle_time_hours) AS completed,
       round(avg(round(cycle_time_hours * 10))) / 10 AS avg_cycle_hours,
       row_number() OVER (ORDER BY avg_cycle_hours DESC NULLS LAST, project_key) AS row_no
FROM {{ticket_facts}} JOIN {{strict_key_prefixes}} USING (issue_key)
GROUP BY project_key
