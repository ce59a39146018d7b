"""Batch jobs: end-to-end pipelines from sources to stored tables, views and published files."""
