"""Delivery analytics on Spark: cycle time, bottleneck and quality metrics.

Durations always come from a ticket's status history, never from its current record.
"""

from flowgauge.session import build_session
from flowgauge.sources.tables import Tables
from flowgauge.workflow import STANDARD, Workflow

__all__ = ["STANDARD", "Tables", "Workflow", "build_session"]
