WITH fates AS (
         SELECT squad, issue_key,
                CASE WHEN done_at IS NOT NULL THEN if(is_rework = 1, 'rework', 'normal')
                     ELSE if(was_dropped = 1, 'dismissed', 'never_done') END AS fate
         FROM {{ticket_facts}} JOIN {{ever_dropped}} USING (issue_key)
     ),
     picked AS (
         SELECT * FROM fates
         QUALIFY row_number() OVER (PARTITION BY squad, fate ORDER BY sha256(issue_key)) <= 3
     )
SELECT squad, fate, issue_key, step_no, status, entered_at, left_at
FROM picked JOIN {{distinct_visits}} USING (issue_key)
