-- Walking down from the roots never meets a loop, and leaves out exactly those caught in one.
WITH RECURSIVE
    parents AS (
        SELECT issue_key, last(to_status ORDER BY changed_at, change_id) AS parent
        FROM changelog
        WHERE field = 'parent'
        GROUP BY issue_key
        HAVING parent IS NOT NULL
    ),
    rooted AS (
        SELECT issue_key, parent AS root_key, 1 AS depth
        FROM parents
        WHERE parent NOT IN (SELECT issue_key FROM parents)
        UNION ALL
        SELECT child.issue_key, root_key, depth + 1
        FROM rooted JOIN parents child ON child.parent = rooted.issue_key
    )
SELECT root_key,
       count(*) AS tickets,
       count(cycle_time_hours) AS completed,
       sum(story_points)::BIGINT AS points,
       max(depth) AS max_depth
FROM {{ticket_facts}} JOIN parents USING (issue_key) LEFT JOIN rooted USING (issue_key)
GROUP BY root_key
