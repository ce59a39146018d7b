"""Structured Streaming jobs whose results do not depend on arrival order, batch sizes or restarts.

Rows can arrive weeks late and must still be processed, so no job drops data behind a watermark.
Each job persists its state in a ``Store``, where late-arriving rows can update it.
"""
