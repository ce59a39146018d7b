SELECT change_id, issue_key, to_status AS to_status_canon, from_status AS from_status_canon,
       changed_at
FROM {{status_rows}}
