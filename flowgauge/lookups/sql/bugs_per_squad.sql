SELECT squad, count(*) AS tickets, count(*) FILTER (issue_type = 'Bug') AS bugs
FROM issues
GROUP BY squad
