SELECT sprint, squad, completed, rework_pct, ifnull(incidents, 0) AS post_release_incidents
FROM {{sprint_throughput}}
LEFT JOIN {{squad_incidents}} USING (sprint, squad)
