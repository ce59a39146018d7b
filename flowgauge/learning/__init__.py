"""Models trained on historical tickets: rework risk, forecasts, clusters and label synonyms."""
