-- One visit per distinct status change. The last of a ticket has no left_at and no hours.
SELECT change_id,
       issue_key,
       from_status,
       to_status AS status,
       changed_at AS entered_at,
       lead(changed_at) OVER history AS left_at,
       date_diff('microsecond', entered_at, left_at) / 1e6 / 3600 AS hours,
       row_number() OVER history AS step_no
FROM (SELECT DISTINCT * FROM {{status_rows}})
WINDOW history AS (PARTITION BY issue_key ORDER BY changed_at, change_id)
