"""The six layers of the model over one set of sources, for jobs that need several of them."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from flowgauge.model import changes, delivery, visits
from flowgauge.sources.scratch import ScratchFolder
from flowgauge.workflow import STANDARD, Workflow


@dataclass(frozen=True)
class Layers:
    """Source tables and their derived layers. Cycle time and rework share one changelog scan."""

    issues: DataFrame
    changelog: DataFrame
    projects: DataFrame
    workflow: Workflow
    milestones: DataFrame
    delivery_model: DataFrame

    @classmethod
    def over(
        cls,
        issues: DataFrame,
        changelog: DataFrame,
        projects: DataFrame,
        workflow: Workflow = STANDARD,
    ) -> Layers:
        """Define the layers lazily, without triggering any computation."""
        milestones = changes.milestones(changelog, workflow).drop(
            "last_status", "last_changed_at"
        )
        model = delivery.delivery_model(
            delivery.with_milestones(issues, milestones), projects
        )
        return cls(issues, changelog, projects, workflow, milestones, model)

    def built(
        self, scratch: ScratchFolder, milestones: DataFrame | None = None
    ) -> Layers:
        """Return a copy with ticket-level layers materialized, so all readers see the same data.

        Pass the changelog's ``milestones`` if they are already materialized.
        """
        if milestones is None:
            milestones = scratch.keep(self.milestones)
        tickets = delivery.with_milestones(self.issues, milestones)
        model = scratch.keep(delivery.delivery_model(tickets, self.projects))
        return replace(self, milestones=milestones, delivery_model=model)

    @property
    def canonical_changelog(self) -> DataFrame:
        """Status changes with canonical labels."""
        return changes.canonical_changelog(self.changelog, self.workflow)

    @property
    def cycle_time(self) -> DataFrame:
        """Cycle times, one row per ticket that ever reached the done status."""
        return changes.cycle_time(self.milestones)

    @property
    def time_in_status(self) -> DataFrame:
        """Hours in status, one row per status change."""
        return visits.time_in_status(self.changelog, self.workflow)

    @property
    def rework_flag(self) -> DataFrame:
        """Rework flags, one row per ticket with status history."""
        return self.milestones.select("issue_key", "is_rework")

    @property
    def priority_crosswalk(self) -> DataFrame:
        """Priority flags, one row per ticket and portfolio entry for its project."""
        return delivery.priority_crosswalk(self.issues, self.projects)
