SELECT squad,
       CASE current_status WHEN 'Code Review' THEN 'In Review' WHEN 'Accepted' THEN 'Done'
            ELSE current_status END AS status,
       count(*) AS tickets,
       sum(story_points)::BIGINT AS points
FROM {{issue_upsert}}
GROUP BY ALL
