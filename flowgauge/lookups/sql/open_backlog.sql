SELECT squad, sprint, issue_key, current_status
FROM issues
WHERE resolved IS NULL
ORDER BY squad NULLS FIRST, sprint NULLS FIRST, issue_key
