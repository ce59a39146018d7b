WITH outcomes AS (
    SELECT squad,
           last_status IN ('Dismissed', 'Cancelled') AS dropped,
           CASE WHEN i.issue_key IS NULL THEN 'no_ticket'
                WHEN m.issue_key IS NULL THEN 'no_history'
                WHEN dropped AND done_at IS NULL THEN 'dismissed'
                WHEN done_at IS NULL THEN 'in_flight'
                WHEN started_at IS NULL THEN 'no_start'
                WHEN done_at < started_at THEN 'negative'
                WHEN dropped THEN 'done_then_dismissed'
                ELSE 'clean' END AS outcome
    FROM issues i FULL JOIN {{ticket_milestones}} m ON i.issue_key = m.issue_key
)
SELECT squad, outcome,
       outcome IN ('negative', 'done_then_dismissed', 'clean') AS is_counted,
       count(*) AS tickets
FROM outcomes
GROUP BY ALL
