-- printf rounds the exact binary value, true ties to even.
SELECT issue_key,
       min(changed_at) FILTER (to_status = 'Staging') AS started_at,
       min(changed_at) FILTER (to_status = 'Done') AS done_at,
       (count(*) FILTER (from_status = 'In Review' AND to_status = 'Staging') > 0)::INT
           AS is_rework,
       last(to_status ORDER BY changed_at, change_id) AS last_status,
       max(changed_at) AS last_changed_at,
       printf('%.1f', date_diff('microsecond', started_at, done_at) / 1e6 / 3600)::DOUBLE
           AS cycle_time_hours
FROM {{status_rows}}
GROUP BY issue_key
