SELECT sprint, squad, completed, rework_pct,
       ifnull(incidents, 0) AS post_release_incidents,
       row_number() OVER (ORDER BY sprint NULLS FIRST, squad NULLS FIRST, post_release_incidents)
           AS row_no
FROM {{sprint_throughput}}
LEFT JOIN {{squad_project_guesses}} USING (squad)
LEFT JOIN {{incident_counts}} USING (sprint, project_key)
