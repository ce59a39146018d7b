WITH windowed AS (
    SELECT *, date_trunc('week', entered_at)::TIMESTAMP - to_days(unnest([0, 7])) AS window_start
    FROM {{distinct_visits}}
)
SELECT split_part(issue_key, '-', 1) AS project_key,
       window_start,
       window_start + INTERVAL 14 DAY AS window_end,
       count(*) FILTER (status = 'Done') AS done_entries,
       count(*) FILTER (from_status = 'In Review') AS review_exits,
       count(*) FILTER (from_status = 'In Review' AND status = 'Staging') AS bounces,
       2 * bounces > review_exits AS is_alert
FROM windowed
GROUP BY project_key, window_start
