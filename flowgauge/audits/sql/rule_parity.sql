SELECT squad,
       count(cycle_time_hours) AS completed,
       count(*) FILTER (cycle_time_hours <> boundaries) AS hours_differ,
       round(avg(round(cycle_time_hours * 10))) / 10 AS avg_elapsed_hours,
       round(avg(boundaries * 10)) / 10 AS avg_boundary_hours,
       count(*) FILTER (issue_key <> '' AND NOT contains(issue_key, '-')) AS prefix_differs
FROM (SELECT *, date_diff('hour', started_at, done_at) AS boundaries FROM {{ticket_facts}})
GROUP BY squad
