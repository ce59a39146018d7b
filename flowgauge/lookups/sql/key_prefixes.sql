SELECT issue_key, split_part(issue_key, '-', 1) AS project_key FROM issues
