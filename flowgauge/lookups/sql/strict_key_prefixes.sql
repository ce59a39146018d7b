SELECT issue_key, regexp_extract(issue_key, '^([^-]*)-', 1) AS project_key FROM issues
