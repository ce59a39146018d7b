WITH observations AS (
    SELECT squad,
           date_diff('microsecond', starts_at, ends_at) AS micros,
           count(cycle_time_hours) * 7 * 86400e6 / micros AS volume,
           avg(is_rework) AS rework,
           ifnull(incidents, 0) * 7 * 86400e6 / micros AS incident_rate
    FROM {{ticket_facts}}
    JOIN sprints USING (sprint)
    LEFT JOIN {{squad_incidents}} USING (sprint, squad)
    WHERE squad IS NOT NULL AND starts_at < ends_at
    GROUP BY squad, sprint, starts_at, ends_at, incidents
)
SELECT squad,
       count(*) AS n_sprints,
       CASE WHEN n_sprints >= 3 AND count(DISTINCT volume) > 1 AND count(DISTINCT rework) > 1
            THEN round(corr(volume, rework), 6) END AS rework_corr,
       CASE WHEN n_sprints >= 3 AND count(DISTINCT volume) > 1 AND count(DISTINCT incident_rate) > 1
            THEN round(corr(volume, incident_rate), 6) END AS incident_corr
FROM observations
GROUP BY squad
