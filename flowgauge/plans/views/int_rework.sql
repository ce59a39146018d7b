-- 1 for a ticket that was sent back at least once, else 0.
SELECT issue_key, is_rework FROM ($milestones)
