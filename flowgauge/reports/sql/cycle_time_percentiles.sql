WITH groups AS (
    SELECT grouping(squad) = 1 AS is_total, squad, list_sort(list(cycle_time_hours)) AS hours
    FROM {{ticket_facts}}
    WHERE cycle_time_hours IS NOT NULL
    GROUP BY ROLLUP (squad)
    HAVING count(*) > 0
)
SELECT is_total, squad,
       len(hours) AS completed,
       hours[(50 * completed + 99) // 100] AS p50_hours,
       hours[(85 * completed + 99) // 100] AS p85_hours,
       hours[(95 * completed + 99) // 100] AS p95_hours
FROM groups
