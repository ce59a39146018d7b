SELECT issue_key,
       count(*) FILTER (previous = 'Done' AND status NOT IN ('Done', 'Dismissed', 'Cancelled'))
           AS reopenings,
       min(entered_at) FILTER (status = 'Done') AS first_done_at,
       max(entered_at) FILTER (status = 'Done') AS last_done_at,
       date_diff('microsecond', first_done_at, last_done_at) / 3600e6 AS hidden_hours,
       last(status ORDER BY step_no) IS NOT DISTINCT FROM 'Done' AS is_done_again
FROM (
    SELECT *, lag(status) OVER (PARTITION BY issue_key ORDER BY step_no) AS previous
    FROM {{distinct_visits}}
)
GROUP BY issue_key
HAVING reopenings > 0
