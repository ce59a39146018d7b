-- The log's status changes under canonical labels, repeats included.
SELECT change_id,
       issue_key,
       CASE from_status WHEN 'Code Review' THEN 'In Review' WHEN 'Accepted' THEN 'Done'
            ELSE from_status END AS from_status,
       CASE to_status WHEN 'Code Review' THEN 'In Review' WHEN 'Accepted' THEN 'Done'
            ELSE to_status END AS to_status,
       changed_at,
       loaded_at
FROM changelog
WHERE field = 'status'
