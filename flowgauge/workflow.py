"""Workflow configuration used to compute all metrics."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from flowgauge.functions.durations import clock_hours, elapsed_hours

Transition = Sequence[str]

# Alternative labels that some squads use for standard statuses.
STANDARD_SYNONYMS = {"Code Review": "In Review", "Accepted": "Done"}

# Expected (from, to) status transitions in the standard workflow.
STANDARD_TRANSITIONS = (
    ("To Do", "Staging"),
    ("Backlog", "Staging"),
    ("Staging", "In Review"),
    ("Staging", "Dismissed"),
    ("In Review", "Staging"),
    ("In Review", "Done"),
)

HOUR_RULES = {"elapsed": elapsed_hours, "clock": clock_hours}


@dataclass(frozen=True)
class Workflow:
    """Status labels and transition rules for an issue tracker. All string matching is exact.

    Attributes:
        status_field: the changelog ``field`` value that identifies status changes.
        synonyms: maps raw labels to canonical labels in one pass; unmapped labels are unchanged.
        start, review, done: canonical labels for started, in-review and completed work.
        dropped: canonical labels for abandoned work.
        rework_moves: (from, to) transitions that count as rework.
        expected_moves: (from, to) transitions that are expected in this workflow.
        hour_rule: ``elapsed`` (to a tenth of an hour) or ``clock`` (hour boundaries crossed).
    """

    status_field: str = "status"
    synonyms: Mapping[str, str] = field(default_factory=STANDARD_SYNONYMS.copy)
    start: str = "Staging"
    review: str = "In Review"
    done: str = "Done"
    dropped: Sequence[str] = ("Dismissed", "Cancelled")
    rework_moves: Sequence[Transition] = (("In Review", "Staging"),)
    expected_moves: Sequence[Transition] = STANDARD_TRANSITIONS
    hour_rule: str = "elapsed"

    def __post_init__(self) -> None:
        if self.hour_rule not in HOUR_RULES:
            raise ValueError(
                f"hour_rule must be one of {sorted(HOUR_RULES)}: {self.hour_rule!r}"
            )
        for transition in (*self.rework_moves, *self.expected_moves):
            if isinstance(transition, str) or len(transition) != 2:
                raise ValueError(
                    f"a move is a (from, to) pair of labels: {transition!r}"
                )

    @classmethod
    def from_json(cls, text: str) -> Workflow:
        """Parse a workflow from a JSON object, using defaults for omitted attributes."""
        return cls(**json.loads(text))

    @property
    def closed(self) -> list[str]:
        """Terminal status labels, covering both completed and abandoned work."""
        return [self.done, *self.dropped]

    def canonical(self, label_col: str) -> Column:
        """Return the label column with synonyms mapped to canonical labels."""
        normalized = col(label_col)
        for raw_label, canonical_label in self.synonyms.items():
            normalized = when(col(label_col) == raw_label, canonical_label).otherwise(
                normalized
            )
        return normalized

    def hours(self, start_col: str, end_col: str) -> Column:
        """Return the hours between two timestamp columns according to ``hour_rule``."""
        return HOUR_RULES[self.hour_rule](start_col, end_col).cast("double")

    def is_rework(self) -> Column:
        """Return whether a canonical status change is a rework transition."""
        return _matches_any_transition(self.rework_moves)

    def is_expected(self) -> Column:
        """Return whether a canonical status change is an expected transition."""
        return _matches_any_transition(self.expected_moves)


def _matches_any_transition(transitions: Sequence[Transition]) -> Column:
    matches = lit(False)
    for source, target in transitions:
        matches |= col("from_status").eqNullSafe(source) & col("to_status").eqNullSafe(
            target
        )
    return matches


STANDARD = Workflow()
