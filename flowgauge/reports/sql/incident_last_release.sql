SELECT incident_id,
       last(issue_key ORDER BY done_at, issue_key) AS released_key,
       max(done_at) AS released_at,
       date_diff('microsecond', released_at, opened_at) / 3600e6 AS hours_since,
       count(*) FILTER (done_at > opened_at - INTERVAL 24 HOUR) AS recent_releases
FROM (SELECT DISTINCT * FROM incidents)
LEFT JOIN {{cycle_time}} ON split_part(issue_key, '-', 1) = project_key AND done_at <= opened_at
GROUP BY incident_id, opened_at
