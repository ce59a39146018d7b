-- Every row of the five extracts as text, with the value that counts towards its control total.
WITH cells(extract_name, control, cells) AS (
    SELECT 'delivery_model', cycle_time_hours,
           [issue_key, squad, sprint, issue_type, assignee_id,
            cycle_time_hours::DECIMAL(18, 1)::VARCHAR, is_rework::VARCHAR, is_priority]
    FROM {{delivery_model}}
    UNION ALL
    SELECT 'squad_summary', avg_cycle_hours,
           [squad, tickets::VARCHAR, avg_cycle_hours::DECIMAL(18, 1)::VARCHAR, completed::VARCHAR,
            rework_pct::VARCHAR]
    FROM {{squad_summary}}
    UNION ALL
    SELECT 'bottleneck', avg_hours_in_status, [status, avg_hours_in_status::VARCHAR, n::VARCHAR]
    FROM {{bottleneck}}
    UNION ALL
    SELECT 'throughput_quality', post_release_incidents,
           [sprint, squad, completed::VARCHAR, rework_pct::VARCHAR, post_release_incidents::VARCHAR]
    FROM {{throughput_quality}}
    UNION ALL
    SELECT 'priority_comparison', avg_cycle_hours,
           [bucket, tickets::VARCHAR, avg_cycle_hours::DECIMAL(18, 1)::VARCHAR]
    FROM {{priority_comparison}}
)
SELECT extract_name, array_to_string([ifnull(c, '') FOR c IN cells], '|') AS row_text, control
FROM cells
