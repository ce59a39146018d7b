WITH reviews AS (
    SELECT change_id, issue_key, squad, entered_at, left_at,
           EXISTS (
               SELECT * FROM projects
               WHERE project_key = split_part(issue_key, '-', 1) AND is_priority = 'Yes'
           ) AS priority_work
    FROM {{distinct_visits}} visits JOIN issues USING (issue_key)
    WHERE visits.status = 'In Review' AND left_at IS NOT NULL
)
SELECT own.change_id, own.issue_key, own.squad, own.priority_work,
       count(*) FILTER (own.entered_at > other.entered_at AND own.left_at < other.left_at)
           AS overtook,
       count(*) FILTER (own.entered_at < other.entered_at AND own.left_at > other.left_at)
           AS overtaken_by,
       count(*) FILTER (
           own.entered_at < other.entered_at AND own.left_at > other.left_at AND other.priority_work
       ) AS overtaken_by_priority
FROM reviews own JOIN reviews other ON own.squad IS NOT DISTINCT FROM other.squad
GROUP BY ALL
