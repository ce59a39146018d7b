WITH entries AS (
         SELECT *, row_number() OVER (PARTITION BY issue_key, status ORDER BY step_no) AS entry_no
         FROM {{distinct_visits}}
         WHERE status IS NOT NULL
     ),
     routes AS (
         SELECT string_agg(status, ' > ' ORDER BY step_no) FILTER (entry_no = 1) AS route,
                max(entry_no) > 1 AS loops,
                date_diff('microsecond', min(entered_at), max(entered_at)) / 3600e6 AS span_hours
         FROM entries
         GROUP BY issue_key
     )
SELECT route,
       count(*) AS tickets,
       count(*) FILTER (loops) AS looping_tickets,
       avg(span_hours) AS avg_span_hours
FROM routes
GROUP BY route
