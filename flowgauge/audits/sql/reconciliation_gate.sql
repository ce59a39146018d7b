WITH checks(check_name, expected, actual, is_blocking) AS (
    SELECT 'modeled_rows', (SELECT count(*) FROM issues), count(*), true
    FROM {{delivery_model}}
    UNION ALL
    SELECT 'completed_tickets', {{finished_ticket_count}}, count(*), true
    FROM {{cycle_time}}
    UNION ALL
    SELECT 'reported_completed', {{finished_ticket_count}}, count(cycle_time_hours), false
    FROM {{delivery_model}}
    UNION ALL
    SELECT 'project_keys', count(project_key), count(DISTINCT project_key), false
    FROM projects
)
SELECT check_name, expected, actual, expected = actual AS is_match, is_blocking FROM checks
