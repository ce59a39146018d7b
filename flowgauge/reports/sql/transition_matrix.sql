SELECT from_status,
       to_status,
       count(DISTINCT change_id) AS moves,
       count(DISTINCT issue_key) AS tickets,
       moves / sum(moves) OVER (PARTITION BY from_status) AS move_share,
       coalesce(
           (from_status IN ('To Do', 'Backlog') AND to_status = 'Staging')
           OR (from_status = 'Staging' AND to_status IN ('In Review', 'Dismissed'))
           OR (from_status = 'In Review' AND to_status IN ('Staging', 'Done')),
           false
       ) AS is_expected
FROM {{status_rows}}
GROUP BY from_status, to_status
