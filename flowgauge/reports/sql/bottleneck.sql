SELECT status,
       round(avg(round(hours_in_status * 10))) / 10 AS avg_hours_in_status,
       count(hours_in_status) AS n,
       row_number() OVER (ORDER BY avg_hours_in_status DESC, status NULLS FIRST) AS row_no
FROM {{time_in_status}}
GROUP BY status
HAVING n > 0
