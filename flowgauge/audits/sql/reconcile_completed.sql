SELECT * EXCLUDE (is_blocking) FROM {{reconciliation_gate}} WHERE check_name = 'completed_tickets'
