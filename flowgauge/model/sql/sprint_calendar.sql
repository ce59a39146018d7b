WITH placed AS (
    SELECT *,
           TIMESTAMP '2024-01-08 09:00:00' AS origin,
           floor(date_diff('microsecond', origin, created) / (14 * 86400e6))::INT AS n
    FROM issues
)
SELECT issue_key,
       'Sprint ' || (88 + n) AS calendar_sprint,
       origin + to_days(14 * n) AS starts_at,
       origin + to_days(14 * (n + 1)) AS ends_at,
       sprint IS NOT DISTINCT FROM calendar_sprint AS matches_record
FROM placed
