"""Metric definitions: status changes, status visits, ticket milestones and the delivery model."""
