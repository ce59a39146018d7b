SELECT f[1] AS issue_key, f[2] AS field, f[3] AS from_status, f[4] AS to_status, f[5] AS changed_at
FROM {{export_fields}}
WHERE source_name = 'changelog' AND len(f) = 5
