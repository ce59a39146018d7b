SELECT issue_key,
       sum(if(status = 'Staging', hours, 0)) AS work_hours,
       sum(if(status = 'In Review', hours, 0)) AS review_hours,
       sum(if(status IN ('Staging', 'In Review'), 0, hours)) AS other_hours,
       count(*) FILTER (status = 'In Review') AS review_visits,
       work_hours / nullif(sum(hours), 0) AS work_share
FROM {{distinct_visits}}
WHERE left_at IS NOT NULL
GROUP BY issue_key
