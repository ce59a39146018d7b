WITH states AS (
    SELECT sprint,
           sprint IS NOT DISTINCT FROM last(to_status ORDER BY changed_at, change_id)
               FILTER (changed_at < starts_at) AS at_start,
           sprint IS NOT DISTINCT FROM last(to_status ORDER BY changed_at, change_id)
               FILTER (changed_at < ends_at) AS at_end,
           sprint IS NOT DISTINCT FROM last(to_status ORDER BY changed_at, change_id) AS at_last,
           count(*) FILTER (to_status = sprint AND starts_at <= changed_at AND changed_at < ends_at)
               > 0 AS joined
    FROM sprints LEFT JOIN changelog ON field = 'sprint'
    GROUP BY sprint, issue_key
)
SELECT sprint,
       count(*) FILTER (at_start) AS n_committed,
       count(*) FILTER (joined AND NOT at_start) AS n_added,
       count(*) FILTER ((at_start OR joined) AND NOT at_end) AS n_removed,
       count(*) FILTER (at_end AND NOT at_last) AS n_carried
FROM states
GROUP BY sprint
