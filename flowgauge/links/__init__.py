"""Ticket link analysis: parent hierarchies, blocker chains and duplicate clusters."""
