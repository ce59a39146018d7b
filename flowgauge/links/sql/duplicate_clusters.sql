WITH RECURSIVE
    links AS (
        SELECT unnest([issue_key, to_status]) AS one, unnest([to_status, issue_key]) AS other
        FROM changelog
        WHERE field = 'duplicate_of' AND to_status IS NOT NULL
    ),
    reach AS (
        SELECT one AS issue_key, one AS member FROM links
        UNION
        SELECT issue_key, other FROM reach JOIN links ON one = member
    )
SELECT reach.issue_key,
       min(member) AS cluster_key,
       count(*) AS cluster_size,
       count(done_at) AS cluster_done
FROM reach LEFT JOIN {{cycle_time}} finished ON finished.issue_key = member
GROUP BY reach.issue_key
