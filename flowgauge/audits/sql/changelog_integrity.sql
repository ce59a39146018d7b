WITH steps AS (
    SELECT *,
           lag(change_id) OVER history AS previous_id,
           lag(changed_at) OVER history AS previous_at,
           lag(to_status) OVER history AS previous_status
    FROM (SELECT *, count(*) AS copies FROM {{status_rows}} GROUP BY ALL)
    WINDOW history AS (PARTITION BY issue_key ORDER BY changed_at, change_id)
)
SELECT issue_key,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(previous_id) FILTER (from_status IS DISTINCT FROM previous_status) AS chain_breaks,
       count(*) FILTER (changed_at = previous_at) AS tied_rows,
       count(*) FILTER (change_id < previous_id) AS clock_reversals,
       count(created) = 0 AS is_orphan
FROM steps LEFT JOIN issues USING (issue_key)
GROUP BY issue_key
HAVING is_orphan OR repeated_rows + chain_breaks + tied_rows + clock_reversals > 0
