SELECT squad,
       count(*) AS tickets,
       avg(date_diff('microsecond', created, resolved)) / 3600e6 AS avg_lead_hours,
       avg(date_diff('microsecond', created, started_at)) / 3600e6 AS avg_queue_hours,
       avg(date_diff('microsecond', started_at, done_at)) / 3600e6 AS avg_cycle_hours,
       avg_lead_hours / nullif(avg_cycle_hours, 0) AS lead_to_cycle
FROM {{ticket_facts}}
WHERE resolved IS NOT NULL AND cycle_time_hours IS NOT NULL
GROUP BY squad
