SELECT issue_key,
       stage AS record_status,
       last_status AS log_status,
       resolved,
       last_changed_at AS log_changed_at,
       stage IS DISTINCT FROM last_status AS status_differs,
       last_status IS NOT DISTINCT FROM 'Done' AND resolved IS DISTINCT FROM last_changed_at
           AS resolved_differs
FROM {{ticket_facts}} JOIN {{current_stages}} USING (issue_key)
WHERE last_changed_at IS NOT NULL AND (status_differs OR resolved_differs)
