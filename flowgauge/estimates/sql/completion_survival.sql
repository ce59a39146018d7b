WITH observed AS (
         SELECT squad, done_at,
                CASE WHEN done_at IS NOT NULL THEN done_at
                     WHEN last_status IN ('Dismissed', 'Cancelled') THEN last_changed_at
                     ELSE (SELECT max(changed_at) FROM changelog) END AS until,
                started_at
         FROM {{ticket_facts}}
         WHERE started_at <= coalesce(done_at, started_at)
     ),
     lasted AS (
         SELECT *, (date_diff('microsecond', started_at, until) // 86400000000)::INT AS day_no
         FROM observed
     ),
     steps AS (
         SELECT d.squad, d.day_no,
                count(*) AS at_risk,
                count(done_at) FILTER (l.day_no = d.day_no) AS finished
         FROM (SELECT DISTINCT squad, day_no FROM lasted WHERE done_at IS NOT NULL) d
         JOIN lasted l ON l.squad IS NOT DISTINCT FROM d.squad AND l.day_no >= d.day_no
         GROUP BY ALL
     )
SELECT *, product(1 - finished / at_risk) OVER (PARTITION BY squad ORDER BY day_no) AS open_share
FROM steps
