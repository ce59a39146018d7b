"""Readers and writers for landed Parquet tables, raw CSV exports, CSV output and stored tables."""
