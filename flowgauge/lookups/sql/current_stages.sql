SELECT issue_key, current_status,
       CASE current_status WHEN 'Code Review' THEN 'In Review' WHEN 'Accepted' THEN 'Done'
            ELSE current_status END AS stage
FROM issues
