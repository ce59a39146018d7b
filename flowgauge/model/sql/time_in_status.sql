SELECT change_id,
       issue_key,
       to_status AS status,
       printf(
           '%.1f', date_diff('microsecond', changed_at, lead(changed_at) OVER history) / 1e6 / 3600
       )::DOUBLE AS hours_in_status
FROM {{status_rows}}
WINDOW history AS (PARTITION BY issue_key ORDER BY changed_at, change_id)
