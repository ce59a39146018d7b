SELECT change_id, issue_key,
       if(from_status = 'In Review' AND to_status = 'Staging', 1, 0) AS is_bounce
FROM {{status_rows}}
