WITH visits AS {{distinct_visits}},
     waiting AS (
         SELECT issue_key, squad, status, entered_at,
                date_diff('microsecond', entered_at, (SELECT max(changed_at) FROM changelog))
                    / 1e6 / 3600 AS age_hours
         FROM visits JOIN issues USING (issue_key)
         WHERE left_at IS NULL AND status NOT IN ('Done', 'Dismissed', 'Cancelled')
     )
SELECT *,
       (SELECT avg((v.hours < w.age_hours)::INT) FROM visits v WHERE v.status = w.status)
           AS shorter_share
FROM waiting w
