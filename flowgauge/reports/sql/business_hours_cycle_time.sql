WITH days AS (
    SELECT issue_key, started_at, done_at,
           least(started_at, done_at) AS since,
           greatest(started_at, done_at) AS until,
           unnest(generate_series(since::DATE, until::DATE, INTERVAL 1 DAY)) AS midnight
    FROM {{ticket_milestones}}
    WHERE cycle_time_hours IS NOT NULL
)
SELECT issue_key, started_at, done_at,
       if(done_at < started_at, -1, 1) * sum(
           (isodow(midnight) <= 5)::INT * greatest(0, date_diff(
               'microsecond',
               greatest(since, midnight + INTERVAL 9 HOUR),
               least(until, midnight + INTERVAL 17 HOUR)
           ))
       ) / 3600e6 AS business_hours
FROM days
GROUP BY issue_key, started_at, done_at
