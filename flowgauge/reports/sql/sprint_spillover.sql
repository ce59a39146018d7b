WITH finished AS (
    SELECT squad, sprint, done_at,
           (
               SELECT last(s.sprint ORDER BY starts_at, s.sprint)
               FROM sprints s
               WHERE starts_at <= done_at AND done_at < ends_at
           ) AS finished_sprint
    FROM {{ticket_facts}}
    WHERE done_at IS NOT NULL
)
SELECT squad, sprint AS recorded_sprint, finished_sprint,
       count(*) AS tickets,
       sum((done_at >= ends_at)::INT)::BIGINT AS overdue_tickets
FROM finished LEFT JOIN sprints USING (sprint)
GROUP BY ALL
