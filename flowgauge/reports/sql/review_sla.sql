WITH reviews AS (
    SELECT issue_key, left_at,
           date_diff(
               'microsecond', entered_at, coalesce(left_at, (SELECT max(changed_at) FROM changelog))
           ) / 3600e6 AS lasted
    FROM {{distinct_visits}}
    WHERE status = 'In Review'
)
SELECT squad, sprint,
       count(*) AS reviews,
       count(*) FILTER (left_at IS NULL) AS open_reviews,
       count(*) FILTER (lasted > 48) AS breaches,
       sum(greatest(lasted - 48, 0)) AS excess_hours
FROM reviews JOIN issues USING (issue_key)
GROUP BY ALL
