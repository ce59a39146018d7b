WITH finishes AS (
    SELECT sprint,
           min(changed_at) FILTER (loaded_at <= ends_at) AS known_then,
           min(changed_at) AS known_now,
           coalesce(starts_at <= known_then AND known_then < ends_at, false) AS counted_then,
           coalesce(starts_at <= known_now AND known_now < ends_at, false) AS counted_now
    FROM sprints LEFT JOIN {{status_rows}} ON to_status = 'Done'
    GROUP BY sprint, starts_at, ends_at, issue_key
)
SELECT sprint,
       count(*) FILTER (counted_then) AS finished_then,
       count(*) FILTER (counted_now) AS finished_now,
       count(*) FILTER (counted_now AND NOT counted_then) AS gained,
       count(*) FILTER (counted_then AND NOT counted_now) AS lost
FROM finishes
GROUP BY sprint
