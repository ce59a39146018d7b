-- Reviews are clipped to each sprint. The queue peaks at a moment when one of them begins.
WITH lasting AS (SELECT * FROM sprints WHERE starts_at < ends_at),
     clipped AS (
         SELECT squad, s.sprint,
                greatest(entered_at, starts_at) AS since,
                least(coalesce(left_at, ends_at), ends_at) AS until
         FROM {{distinct_visits}} JOIN issues USING (issue_key), lasting s
         WHERE status = 'In Review' AND since < until
     ),
     depths AS (
         SELECT m.squad, m.sprint, m.since AS moment, count(*) AS depth
         FROM (SELECT DISTINCT squad, sprint, since FROM clipped) m
         JOIN clipped c ON c.squad IS NOT DISTINCT FROM m.squad AND c.sprint = m.sprint
                       AND c.since <= m.since AND m.since < c.until
         GROUP BY ALL
         UNION ALL
         SELECT DISTINCT squad, s.sprint, starts_at, 0 FROM issues, lasting s
     )
SELECT squad, sprint,
       max(depth) AS peak_wip,
       first(moment ORDER BY depth DESC, moment) AS peak_at,
       (
           SELECT coalesce(sum(date_diff('microsecond', since, until)), 0)
           FROM clipped c
           WHERE c.squad IS NOT DISTINCT FROM d.squad AND c.sprint = d.sprint
       ) / date_diff('microsecond', starts_at, ends_at) AS avg_wip
FROM depths d JOIN lasting USING (sprint)
GROUP BY squad, sprint, starts_at, ends_at
