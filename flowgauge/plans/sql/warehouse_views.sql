WITH visits AS (
         SELECT issue_key, to_status,
                date_diff('hour', changed_at, lead(changed_at) OVER history) AS hours
         FROM {{status_rows}}
         WINDOW history AS (PARTITION BY issue_key ORDER BY changed_at, change_id)
     ),
     clocked AS (
         SELECT issue_key,
                date_diff('hour', started_at, done_at) AS cycle_hours,
                (sum(hours) FILTER (to_status = 'In Review'))::BIGINT AS review_hours
         FROM visits JOIN {{ticket_milestones}} USING (issue_key)
         GROUP BY ALL
     )
SELECT model.* REPLACE (cycle_hours AS cycle_time_hours), review_hours
FROM {{delivery_model}} model LEFT JOIN clocked USING (issue_key)
