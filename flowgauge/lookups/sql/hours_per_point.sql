SELECT squad,
       sum(story_points)::BIGINT AS points,
       CASE WHEN points > 0 THEN round(sum(round(cycle_time_hours * 10)) / points) / 10 END
           AS hours_per_point
FROM {{ticket_facts}}
WHERE cycle_time_hours IS NOT NULL AND story_points IS NOT NULL
GROUP BY squad
