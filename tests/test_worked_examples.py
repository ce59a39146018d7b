"""Tests against hand-computed results for exact boundaries, ties, null groups and duplicates."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from flowgauge.registry import all_queries
from tests.support import at, land_all_tables, make_changelog, rows_of, ticket

WORK = "Staging"
REVIEW = "In Review"
DONE = "Done"


class Example(NamedTuple):
    tables: dict[str, list[tuple]]
    rows: list[tuple]


def make_example(*expected_rows: tuple, **tables: list[tuple]) -> Example:
    return Example(tables, list(expected_rows))


def make_changelog_row(
    change_id, issue_key, old_value, new_value, hour, field="status", loaded=None
):
    return (
        change_id,
        issue_key,
        field,
        old_value,
        new_value,
        at(hour),
        at(hour if loaded is None else loaded),
    )


def sprint(name, start_hour, end_hour):
    return name, at(start_hour), at(end_hour)


def finished(**done_hour_by_key):
    return make_changelog(
        **{
            key: [(WORK, 0), (DONE, done_hour)]
            for key, done_hour in done_hour_by_key.items()
        }
    )


def duplicate_rows(rows):
    return rows * 2


def date_at_day(day_offset):
    return at(24 * day_offset).date()


def make_rework_steps(rework_count, done_hour):
    return [
        (WORK, 0),
        *[("Code Review", 0), (WORK, 0)] * rework_count,
        (DONE, done_hour),
    ]


# A-1 is reworked once, A-2 is dismissed, and "loose" has no changelog rows and no hyphen in its key.
BOARD = {
    "issues": [
        ticket("A-1", squad="Alpha", sprint="S", story_points=4, resolved=at(1.25)),
        ticket(
            "A-2",
            squad="Alpha",
            sprint="S",
            issue_type="Bug",
            current_status="Accepted",
        ),
        ticket("loose", created=at(0.99), resolved=at(1.01)),
    ],
    "changelog": duplicate_rows(
        make_changelog(A_1=make_rework_steps(1, 5), A_2=[("Dismissed", 2)])
    ),
    "projects": [("P", "The ALPHABET", "A", "Funded", "Yes")],
    "incidents": duplicate_rows([("I1", "A", "S", "P1", at(9), "A-1")]),
}

EXAMPLES = {
    # Covers back-to-back reviews, a zero-duration review and one still open at sprint end.
    "review_queue_depth": make_example(
        (None, "S", 0, at(10), 0.0),
        ("Q", "S", 2, at(16), 1.2),
        issues=[*(ticket(f"A-{n}", squad="Q") for n in range(1, 5)), ticket("B-1")],
        changelog=duplicate_rows(
            make_changelog(
                A_1=[(REVIEW, 5), (DONE, 12)],
                A_2=[("Code Review", 12), (DONE, 18)],
                A_3=[(REVIEW, 13), (DONE, 13)],
                A_4=[(REVIEW, 16)],
            )
        ),
        sprints=[sprint("S", 10, 20), sprint("no length", 20, 20)],
    ),
    "reviewer_load": make_example(
        (None, None, 1, 1.0),
        ("u", "Una", 2, 5.0),
        ("v", None, 1, 4.0),
        changelog=[
            *make_changelog(
                A_1=[(REVIEW, 0), (DONE, 7)], A_2=[(REVIEW, 0), (WORK, 3), (REVIEW, 4)]
            ),
            make_changelog_row(11, "A-1", None, "passed on at once", 1, "assignee"),
            make_changelog_row(12, "A-1", None, "u", 1, "assignee"),
            make_changelog_row(13, "A-1", "u", "v", 3, "assignee"),
            make_changelog_row(14, "A-1", "v", "too late", 7, "assignee"),
            make_changelog_row(15, "A-2", None, "u", 0, "assignee"),
            make_changelog_row(16, "A-2", "u", "v", 9, "assignee"),
        ],
        assignees=[("u", "Una")],
    ),
    "aging_work": make_example(
        ("A-1", None, REVIEW, at(7), 3.0, 0.5),
        ("A-2", None, "Blocked", at(10), 0.0, None),
        issues=[ticket(f"A-{n}") for n in range(1, 6)],
        changelog=duplicate_rows(
            make_changelog(
                A_1=[(REVIEW, 7)],
                A_2=[(REVIEW, 7), ("Blocked", 10)],
                A_3=[("Cancelled", 1)],
                A_4=[(None, 1)],
                GONE_1=[(REVIEW, 0), (WORK, 2)],
            )
        ),
    ),
    "cumulative_flow": make_example(
        (date_at_day(0), None, REVIEW, 1),
        (date_at_day(1), None, None, 1),
        (date_at_day(1), None, REVIEW, 1),
        (date_at_day(2), None, None, 1),
        (date_at_day(2), None, REVIEW, 1),
        issues=[ticket("A-1"), ticket("A-2")],
        changelog=make_changelog(
            A_1=[(WORK, 5), (REVIEW, 5)], A_2=[(None, 24)], GONE_1=[(DONE, 71)]
        ),
    ),
    "ticket_stage_hours": make_example(
        ("A-1", 2.0, 1.0, 5.0, 2, 0.25),
        ("A-2", 0.0, 0.0, 0.0, 0, None),
        changelog=duplicate_rows(
            make_changelog(
                A_1=[
                    (WORK, 0),
                    (REVIEW, 2),
                    (None, 3),
                    (REVIEW, 4),
                    (DONE, 4),
                    (REVIEW, 8),
                ],
                A_2=[(WORK, 1), (DONE, 1)],
                A_3=[(WORK, 1)],
            )
        ),
    ),
    "workflow_variants": make_example(
        (DONE, 1, 0, 0.0),
        ("Staging > In Review", 2, 1, 2.5),
        changelog=duplicate_rows(
            make_changelog(
                A_1=[(WORK, 0), ("Code Review", 0), (None, 9)],
                A_2=[(WORK, 1), (REVIEW, 2), (WORK, 6)],
                A_3=[("Accepted", 1)],
                A_4=[(None, 1)],
            )
        ),
    ),
    "transition_matrix": make_example(
        (None, WORK, 1, 1, 1.0, False),
        (REVIEW, None, 1, 1, 0.25, False),
        (REVIEW, DONE, 3, 2, 0.75, True),
        changelog=duplicate_rows(
            [
                make_changelog_row(1, "A-1", REVIEW, DONE, 1),
                make_changelog_row(2, "A-1", "Code Review", "Accepted", 1),
                make_changelog_row(3, "A-2", REVIEW, DONE, 1),
                make_changelog_row(4, "A-2", REVIEW, None, 2),
                make_changelog_row(5, "A-2", None, WORK, 3),
            ]
        ),
    ),
    "reopened_tickets": make_example(
        ("A-1", 2, at(1), at(7), 6.0, True),
        ("A-2", 1, at(1), at(1), 0.0, False),
        changelog=duplicate_rows(
            make_changelog(
                A_1=[(DONE, 1), (WORK, 1), ("Accepted", 3), (REVIEW, 4), (DONE, 7)],
                A_2=[(DONE, 1), (WORK, 2), (None, 3)],
                A_3=[
                    (DONE, 1),
                    ("Cancelled", 2),
                    (WORK, 3),
                    (DONE, 4),
                    (None, 5),
                    (WORK, 6),
                ],
            )
        ),
    ),
    # A-1 closes and A-2 is created exactly on a daily snapshot boundary.
    "sprint_burndown": make_example(
        ("S", None, 0, 1, 3),
        ("S", None, 1, 1, 0),
        ("S", None, 2, 0, 0),
        issues=[
            ticket("A-1", sprint="S", story_points=3),
            ticket("A-2", sprint="S", created=at(24)),
            ticket("A-3", sprint="unlisted"),
        ],
        changelog=make_changelog(A_1=[(DONE, 24), (WORK, 30)], A_2=[("Dismissed", 25)]),
        sprints=[sprint("S", 0, 48)],
    ),
    "sprint_scope_change": make_example(
        ("S", 1, 2, 1, 1),
        ("quiet", 0, 0, 0, 0),
        changelog=duplicate_rows(
            [
                make_changelog_row(1, "A-1", None, "S", 9, "sprint"),
                make_changelog_row(2, "A-1", "S", "T", 20, "sprint"),
                make_changelog_row(3, "A-2", None, "S", 10, "sprint"),
                make_changelog_row(4, "A-3", None, "S", 15, "sprint"),
                make_changelog_row(5, "A-3", "S", None, 15, "sprint"),
                make_changelog_row(6, "A-4", None, "S", 20, "sprint"),
            ]
        ),
        sprints=[sprint("S", 10, 20), sprint("quiet", 30, 40)],
    ),
    "velocity": make_example(
        (None, None, None, 0, None),
        ("S", None, 1, 4, 0.3),
        issues=[
            *(
                ticket(f"A-{n}", sprint="S", story_points=p)
                for n, p in enumerate([0, 0, 0, 1, 8])
            ),
            ticket("B-1"),
        ],
        changelog=duplicate_rows(finished(A_0=1, A_1=1, A_2=1, A_3=-1, B_1=1)),
    ),
    "weekly_throughput": make_example(
        (None, None, 0, None),
        ("four weeks", None, 1, 0.3),
        ("no length", None, 1, None),
        issues=[
            ticket("A-1", sprint="four weeks"),
            ticket("A-2", sprint="no length"),
            ticket("B"),
        ],
        changelog=finished(A_1=9999, A_2=1),
        sprints=[sprint("four weeks", 0, 672), sprint("no length", 5, 5)],
    ),
    "volume_surge": make_example(
        ("S100", None, 1, 0.0, 0, 1, 1),
        ("S102", None, 2, 0.0, 0, 1, 1),
        ("S103", None, 0, 0.0, 0, -2, 3),
        ("S99", None, 0, 0.0, 0, None, None),
        issues=[
            ticket(f"A-{n}", sprint=f"S{s}")
            for n, s in enumerate([99, 100, 102, 102, 103])
        ],
        changelog=finished(A_1=1, A_2=1, A_3=1),
        sprints=[sprint(f"S{n}", n, n + 1) for n in range(99, 104)],
    ),
    "kpi_tiles": make_example(
        (False, -0.3, 2, 33.3),
        (True, None, 0, None),
        issues=[ticket(f"A-{n}") for n in range(1, 4)],
        changelog=make_changelog(
            A_1=make_rework_steps(2, 0.5), A_2=[(DONE, 0), (WORK, 1)]
        ),
        projects=[("P", "Alpha", "A", None, "yes")],
    ),
    "bottleneck_share": make_example(
        (None, 75.0, 60.0),
        (WORK, 25.0, 40.0),
        changelog=make_changelog(A_1=[(WORK, 0), (WORK, 1), (None, 2), (DONE, 5)]),
    ),
    "rework_cost": make_example(
        (None, "0", 2, 1, 0, 2.0, 0.0),
        (None, "3+", 2, 2, 1, 5.3, 3.3),
        ("Q", "1", 1, 1, 0, 4.0, None),
        issues=[*(ticket(f"A-{n}") for n in range(4)), ticket("B-1", squad="Q")],
        changelog=duplicate_rows(
            make_changelog(
                A_1=make_rework_steps(0, 2),
                A_2=make_rework_steps(3, 5),
                A_3=make_rework_steps(4, 5.5),
                B_1=make_rework_steps(1, 4),
            )
        ),
        incidents=[(f"I{n}", None, None, None, at(9), "A-2") for n in range(2)],
    ),
    # A-1 loads at the cutoff, A-2 loads late, A-3 has a late row with an earlier completion, and A-4 completes at sprint end.
    "late_row_restatement": make_example(
        ("S", 2, 2, 1, 1),
        changelog=duplicate_rows(
            [
                make_changelog_row(1, "A-1", None, DONE, 10, loaded=20),
                make_changelog_row(2, "A-2", None, "Accepted", 19, loaded=21),
                make_changelog_row(3, "A-3", None, DONE, 15),
                make_changelog_row(4, "A-3", None, DONE, 9, loaded=30),
                make_changelog_row(5, "A-4", None, DONE, 20),
            ]
        ),
        sprints=[sprint("S", 10, 20)],
    ),
    "changelog_integrity": make_example(
        ("A-1", 1, 1, 1, 1, False),
        ("GONE-1", 0, 0, 0, 0, True),
        issues=[ticket("A-1"), ticket("A-2")],
        changelog=[
            *duplicate_rows([make_changelog_row(15, "A-1", None, "Code Review", 1)]),
            make_changelog_row(16, "A-1", REVIEW, None, 1),
            make_changelog_row(14, "A-1", None, WORK, 2),
            make_changelog_row(17, "A-1", None, DONE, 3),
            *finished(A_2=1, GONE_1=1),
        ],
    ),
    "dedup_latest": make_example(
        (*ticket("A-1"), False, 2, at(5), 3),
        ("A-2", *[None] * 9, True, 4, at(1), 1),
        issue_updates=duplicate_rows(
            [
                (1, *ticket("A-1", squad="tied"), False, at(5), at(9)),
                (2, *ticket("A-1"), False, at(5), at(5)),
                (3, *ticket("A-1", squad="older"), False, at(4), at(9)),
                (4, "A-2", *[None] * 9, True, at(1), at(1)),
            ]
        ),
    ),
    "completion_survival": make_example(
        (None, 0, 4, 1, 0.75),
        (None, 1, 2, 1, 0.375),
        issues=[ticket(f"A-{n}") for n in range(1, 6)],
        changelog=make_changelog(
            A_1=[(WORK, 0), (DONE, 23.9)],
            A_2=[(WORK, 0), (DONE, 24)],
            A_3=[(WORK, 0), ("Cancelled", 3)],
            A_4=[(WORK, 0)],
            A_5=[(DONE, 0), (WORK, 1)],
        ),
    ),
    # Tied start or end times do not count as overtaking, but a zero-duration review can overtake.
    "review_overtaking": make_example(
        (0, "A-1", None, False, 0, 2, 1),
        (1000, "A-2", None, False, 0, 1, 1),
        (2000, "A-3", None, False, 1, 1, 1),
        (3000, "P-1", None, True, 3, 0, 0),
        (4000, "P-2", "Q", True, 0, 0, 0),
        issues=[
            *map(ticket, ["A-1", "A-2", "A-3", "A-4", "P-1"]),
            ticket("P-2", squad="Q"),
        ],
        changelog=duplicate_rows(
            make_changelog(
                A_1=[(REVIEW, 0), (DONE, 9)],
                A_2=[("Code Review", 0), (DONE, 5)],
                A_3=[(REVIEW, 1), (WORK, 5)],
                P_1=[(REVIEW, 2), (DONE, 2)],
                P_2=[(REVIEW, 2), (DONE, 3)],
                A_4=[(REVIEW, -1)],
            )
        ),
        projects=duplicate_rows([("P", "Urgent", "P", None, "Yes")]),
    ),
}

LOOKUPS = {
    "current_stages": [
        ("A-1", "To Do", "To Do"),
        ("A-2", "Accepted", DONE),
        ("loose", "To Do", "To Do"),
    ],
    "key_prefixes": [("A-1", "A"), ("A-2", "A"), ("loose", "loose")],
    "strict_key_prefixes": [("A-1", "A"), ("A-2", "A"), ("loose", "")],
    "resolved_tickets": [("A-1", "Alpha", at(1.25)), ("loose", None, at(1.01))],
    "bugs_per_squad": [(None, 1, 0), ("Alpha", 2, 1)],
    "planned_load": [(None, None, 1, None), ("S", "Alpha", 2, 4)],
    "tickets_per_prefix": [("A", 2), ("loose", 1)],
    "changes_per_field": [("status", 10)],
    "first_reviews": [("A-1", at(0)), ("A-2", None)],
    "ever_dropped": [("A-1", 0), ("A-2", 1)],
    "finished_ticket_count": [(1,)],
    "cycle_time_by_type": [("Bug", 0, None), ("Story", 1, 5.0)],
    "rework_by_type": [("Bug", 1, 0.0), ("Story", 2, 50.0)],
    "hours_per_point": [("Alpha", 4, 1.3)],
    "squad_project_guesses": [(None, None, None), ("Alpha", "The ALPHABET", "A")],
    "incidents_per_project": [("P", "The ALPHABET", 1)],
    "incidents_per_ticket": [("A-1", 1), ("A-2", 0), ("loose", 0)],
}
EXAMPLES |= {name: Example(BOARD, rows) for name, rows in LOOKUPS.items()}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, folder):
        data_dir = land_all_tables(folder, **EXAMPLES[name].tables)
        return rows_of(all_queries()[name](spark.newSession(), data_dir))

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name].rows
