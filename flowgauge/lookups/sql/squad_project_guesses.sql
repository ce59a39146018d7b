WITH squads AS (SELECT DISTINCT squad FROM issues),
     letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capital, lower(capital) AS small)
SELECT squad, project_name, project_key
FROM squads
LEFT JOIN (SELECT * FROM projects, letters)
       ON translate(project_name, capital, small)
          LIKE concat('%', translate(left(squad, 4), capital, small), '%')
      AND squad IS NOT NULL
