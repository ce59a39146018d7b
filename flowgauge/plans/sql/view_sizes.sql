SELECT 'stg_changelog' AS view_name, count(*) AS n_rows FROM {{canonical_changelog}}
UNION ALL SELECT 'int_cycle_time', count(*) FROM {{cycle_time}}
UNION ALL SELECT 'int_time_in_status', count(*) FROM {{time_in_status}}
UNION ALL SELECT 'int_rework', count(*) FROM {{rework_flag}}
UNION ALL SELECT 'int_issue_priority', count(*) FROM {{priority_crosswalk}}
UNION ALL SELECT 'vw_squad_delivery', count(*) FROM {{delivery_model}}
