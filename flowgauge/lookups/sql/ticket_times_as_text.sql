SELECT issue_key,
       strftime(created, '%Y-%m-%dT%H:%M:%SZ') AS created,
       strftime(resolved, '%Y-%m-%dT%H:%M:%SZ') AS resolved
FROM issues
