WITH parsed AS (
    SELECT line_id, f[5] AS written,
           regexp_replace(written, 'Z$', '') AS bare,
           try_strptime(bare, '%Y-%m-%dT%H:%M:%S') AS moment
    FROM {{export_fields}}
    WHERE source_name = 'changelog' AND len(f) = 5
)
SELECT line_id, written,
       CASE WHEN strftime(moment, '%Y-%m-%dT%H:%M:%S') = bare AND year(moment) > 0 THEN moment END
           AS changed_at
FROM parsed
