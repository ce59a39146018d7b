SELECT sprint, squad, completed,
       CASE WHEN starts_at < ends_at THEN
           round(10 * completed * 7 * 86400e6 / date_diff('microsecond', starts_at, ends_at)) / 10
       END AS completed_per_week
FROM {{sprint_throughput}}
LEFT JOIN sprints USING (sprint)
