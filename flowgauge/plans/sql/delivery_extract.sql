SELECT row_number() OVER (
           ORDER BY m.squad NULLS FIRST, m.sprint NULLS FIRST, m.issue_key,
                    m.is_priority NULLS FIRST
       ) AS row_no,
       nullif(issue_key, '') AS issue_key,
       nullif(squad, '') AS squad,
       nullif(sprint, '') AS sprint,
       nullif(issue_type, '') AS issue_type,
       nullif(assignee_id, '') AS assignee_id,
       cycle_time_hours,
       is_rework,
       nullif(is_priority, '') AS is_priority
FROM {{delivery_model}} m
