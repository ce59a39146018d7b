SELECT issue_key, squad, project_name,
       CASE WHEN squad IS NOT NULL AND project_name IS NOT NULL THEN EXISTS (
           SELECT 1 FROM {{squad_project_guesses}} guess
           WHERE guess.squad = t.squad AND guess.project_name = t.project_name
       ) END AS is_hit
FROM {{ticket_projects}} t
