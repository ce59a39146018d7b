SELECT issue_key, squad, resolved FROM issues WHERE resolved IS NOT NULL
