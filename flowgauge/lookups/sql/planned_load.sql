SELECT sprint, squad, count(*) AS tickets, sum(story_points)::BIGINT AS points
FROM issues
GROUP BY ALL
