SELECT sprint, squad,
       sum(story_points)::BIGINT AS points,
       count(story_points) AS pointed_tickets,
       round(10 * points / pointed_tickets) / 10 AS avg_points
FROM {{ticket_facts}}
WHERE cycle_time_hours IS NOT NULL
GROUP BY sprint, squad
