WITH checkpoints AS (
         SELECT sprint, starts_at,
                unnest(generate_series(starts_at, ends_at, INTERVAL 24 HOUR)) AS moment
         FROM sprints
     ),
     closings AS (
         SELECT issue_key, min(changed_at) AS closed_at
         FROM {{status_rows}}
         WHERE to_status IN ('Done', 'Dismissed', 'Cancelled')
         GROUP BY issue_key
     ),
     states AS (
         SELECT *, created <= moment AND (closed_at IS NULL OR closed_at > moment) AS remains
         FROM issues JOIN checkpoints USING (sprint) LEFT JOIN closings USING (issue_key)
     )
SELECT sprint, squad,
       date_diff('day', starts_at, moment)::INT AS day_no,
       count(*) FILTER (remains) AS remaining_tickets,
       coalesce(sum(story_points) FILTER (remains), 0)::BIGINT AS remaining_points
FROM states
GROUP BY ALL
