WITH deltas AS (
    SELECT sprint, squad, completed, rework_pct,
           sum(post_release_incidents)::BIGINT AS post_release_incidents,
           completed - lag(completed) OVER (PARTITION BY squad ORDER BY starts_at, sprint)
               AS completed_delta
    FROM {{throughput_quality}} JOIN sprints USING (sprint)
    GROUP BY sprint, starts_at, squad, completed, rework_pct
)
SELECT *,
       CASE WHEN completed_delta IS NOT NULL THEN 1 + (
           SELECT count(*)
           FROM deltas other
           WHERE other.squad IS NOT DISTINCT FROM d.squad
             AND other.completed_delta > d.completed_delta
       ) END::INT AS surge_rank
FROM deltas d
