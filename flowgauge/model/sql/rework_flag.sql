SELECT issue_key, is_rework FROM {{ticket_milestones}}
