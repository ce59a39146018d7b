SELECT issue_key AS ticket, squad AS team, issue_type AS kind, story_points AS points FROM issues
