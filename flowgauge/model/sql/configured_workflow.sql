WITH moves AS (
    SELECT issue_key,
           changed_at,
           coalesce(f.canon_label, from_status) AS source,
           coalesce(t.canon_label, to_status) AS target
    FROM changelog
    LEFT JOIN status_labels f ON f.raw_label = from_status
    LEFT JOIN status_labels t ON t.raw_label = to_status
    WHERE field = 'status'
)
SELECT issue_key,
       min(changed_at) FILTER (target = 'Staging') AS started_at,
       min(changed_at) FILTER (target = 'Done') AS done_at,
       printf('%.1f', date_diff('microsecond', started_at, done_at) / 1e6 / 3600)::DOUBLE
           AS cycle_time_hours,
       (count(*) FILTER (source IN ('In Review', 'In Test') AND target = 'Staging') > 0)::INT
           AS is_rework
FROM moves
GROUP BY issue_key
