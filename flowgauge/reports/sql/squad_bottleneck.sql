WITH closed AS (
         SELECT squad, status, round(hours_in_status * 10) AS tenths
         FROM {{time_in_status}} JOIN issues USING (issue_key)
         WHERE hours_in_status IS NOT NULL
     )
SELECT squad, status,
       round(avg(tenths)) / 10 AS avg_hours_in_status,
       count(*) AS n,
       (
           round(avg(tenths))
           - (SELECT round(avg(tenths)) FROM closed WHERE status IS NOT DISTINCT FROM c.status)
       ) / 10 AS extra_hours
FROM closed c
GROUP BY squad, status
