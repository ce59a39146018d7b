SELECT *
FROM {{delivery_model}}
LEFT JOIN (
    SELECT issue_key, date_trunc('quarter', max(loaded_at))::DATE AS refreshed_in
    FROM {{status_rows}}
    GROUP BY issue_key
) USING (issue_key)
