-- No view of its own: the one aggregate over the log that three views state their metrics by.
SELECT issue_key,
       min(changed_at) FILTER (WHERE to_status_canon = $start) AS started_at,
       min(changed_at) FILTER (WHERE to_status_canon = $done) AS done_at,
       min($clock_hour) FILTER (WHERE to_status_canon = $done)
           - min($clock_hour) FILTER (WHERE to_status_canon = $start) AS cycle_time_hours,
       CAST(count_if($is_rework_move) > 0 AS INT) AS is_rework
FROM ${schema}stg_changelog
GROUP BY issue_key
