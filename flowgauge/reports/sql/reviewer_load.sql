WITH handovers AS (
         SELECT DISTINCT issue_key, changed_at, change_id, to_status AS assignee_id
         FROM changelog WHERE field = 'assignee'
         UNION ALL
         SELECT DISTINCT issue_key, TIMESTAMP '-infinity', 0, NULL FROM changelog
     ),
     holdings AS (
         SELECT *,
                lead(changed_at, 1, TIMESTAMP 'infinity')
                    OVER (PARTITION BY issue_key ORDER BY changed_at, change_id) AS held_until
         FROM handovers
     ),
     shares AS (
         SELECT issue_key, assignee_id,
                greatest(entered_at, changed_at) AS since,
                least(left_at, held_until) AS until
         FROM {{distinct_visits}} JOIN holdings USING (issue_key)
         WHERE status = 'In Review' AND left_at IS NOT NULL AND since < until
     )
SELECT assignee_id, assignee_name,
       count(DISTINCT issue_key) AS tickets,
       sum(date_diff('microsecond', since, until)) / 3600e6 AS review_hours
FROM shares LEFT JOIN assignees USING (assignee_id)
GROUP BY ALL
