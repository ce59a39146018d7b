WITH held AS (
    SELECT issue_key, status, sum(date_diff('microsecond', entered_at, left_at)) AS micros
    FROM {{distinct_visits}}
    WHERE status IS NOT NULL AND left_at IS NOT NULL
    GROUP BY ALL
)
SELECT squad,
       (row_number() OVER (PARTITION BY squad ORDER BY cycle_time_hours DESC, issue_key))::INT
           AS slow_rank,
       issue_key,
       cycle_time_hours,
       (SELECT first(status ORDER BY micros DESC, status) FROM held WHERE issue_key = t.issue_key)
           AS longest_status
FROM {{ticket_facts}} t
WHERE cycle_time_hours IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY squad ORDER BY cycle_time_hours DESC, issue_key) <= 10
