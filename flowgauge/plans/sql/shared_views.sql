SELECT 'before' AS stage, *
FROM (
    WITH changelog AS (SELECT * FROM main.changelog WHERE loaded_at < TIMESTAMP '2024-10-01')
    SELECT * FROM {{view_totals}}
)
UNION ALL
SELECT 'after', * FROM {{view_totals}}
