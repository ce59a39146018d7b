-- Each of the six views with its rows and its control total.
WITH visits AS (
    SELECT date_diff('hour', changed_at, lead(changed_at) OVER history) AS hours
    FROM {{status_rows}}
    WINDOW history AS (PARTITION BY issue_key ORDER BY changed_at, change_id)
), totals(view_name, n_rows, total) AS (
    SELECT 'stg_changelog', count(*), count(*) FILTER (to_status = 'Done') FROM {{status_rows}}
    UNION ALL
    SELECT 'int_cycle_time', count(*), sum(date_diff('hour', started_at, done_at))
    FROM {{cycle_time}}
    UNION ALL
    SELECT 'int_time_in_status', count(*), sum(hours) FROM visits
    UNION ALL
    SELECT 'int_rework', count(*), sum(is_rework) FROM {{rework_flag}}
    UNION ALL
    SELECT 'int_issue_priority', count(*), count(*) FILTER (is_priority = 'Yes')
    FROM {{priority_crosswalk}}
    UNION ALL
    SELECT 'vw_squad_delivery', count(*), sum(cycle_time_hours) FROM {{warehouse_views}}
)
SELECT view_name, n_rows, coalesce(total, 0)::BIGINT AS control_total FROM totals
