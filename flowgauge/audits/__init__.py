"""Data quality checks on the source tables and the model behind the published metrics."""
