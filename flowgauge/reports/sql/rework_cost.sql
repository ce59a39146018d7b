WITH bounces AS (
         SELECT issue_key, count(DISTINCT change_id) AS n
         FROM {{status_rows}}
         WHERE from_status = 'In Review' AND to_status = 'Staging'
         GROUP BY issue_key
     ),
     bands AS (
         SELECT squad,
                if(n >= 3, '3+', ifnull(n, 0)::VARCHAR) AS bounce_band,
                count(*) AS tickets,
                count(cycle_time_hours) AS completed,
                count(*) FILTER (issue_key IN (SELECT caused_by FROM incidents)) AS escaped_tickets,
                round(avg(round(cycle_time_hours * 10))) / 10 AS avg_cycle_hours
         FROM {{ticket_facts}} LEFT JOIN bounces USING (issue_key)
         GROUP BY squad, bounce_band
     )
SELECT b.*, round(b.avg_cycle_hours - smooth.avg_cycle_hours, 1) AS extra_hours
FROM bands b
LEFT JOIN bands smooth ON smooth.squad IS NOT DISTINCT FROM b.squad AND smooth.bounce_band = '0'
