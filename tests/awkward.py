"""Synthetic issue tracker data with a high rate of edge cases.

Timestamps cluster on sprint, day and deadline boundaries, on rounding ties and in a DST gap.
The changelog is skewed, with one ticket holding a third of its rows. Nulls, duplicates and
inconsistent spellings appear wherever they are allowed.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta

from flowgauge.sources.records import BYTE_ORDER_MARK, SOURCES
from flowgauge.sources.tables import SCHEMAS, TICKET_RECORD_COLUMNS

BASE_TIME = datetime(2024, 2, 26)
SKEWED_TICKET = "OPS-7"

PREFIXES = ["PAY", "PAY", "WEB", "WEB", "OPS", "pay", "LOST", "É", "A-B"]
COMMON_SQUADS = ["Payments", "payments ", "Web", "Web"]
SQUADS = COMMON_SQUADS + [
    "Ops",
    "Équipe",
    "éQUIPE",
    'Risk, "Trust"',
    "Q_ Guild",
    "9% Up",
    "%",
]
SQUADS += ["I\\O", "配送", "🚚 Fleet", "ｗide", "#1", "two\nlines", "", None]

LABELS = ["Staging"] * 6 + ["In Review", "Code Review"] * 3 + ["Done", "Accepted"] * 2
LABELS += [
    "To Do",
    "Backlog",
    "In Test",
    "Blocked",
    "Dismissed",
    "Cancelled",
    "In Progress",
]
LABELS += ["done", " Staging", "In\xa0Review", "LIVRÉ", "a > b", "", None]

EDGE_CASE_TEXTS = [
    'say "hi", \\n\\"',
    " padded ",
    "line\nfeed",
    "cr\rlf\r\n",
    "#hash",
    '"',
]
EDGE_CASE_TEXTS += ["界" * 40_000, "", None]

# (name, start, end) in days from BASE_TIME. Covers gaps, overlaps, zero and negative durations.
SPRINTS = [
    ("Sprint 8", 0, 14),
    ("Sprint 9", 14, 21),
    ("Sprint 10", 20, 35.5),
    ("Sprint 11", 38.25, 45),
    ("Sprint 11b", 38.25, 41),
    ("Sprint 12", 45, 45),
    ("Sprint 13", 50, 47),
    ("Sprint 14", 90, 104),
]
SPRINT_NAMES = [
    *(name for name, _, _ in SPRINTS),
    "Sprint 8",
    "Sprint 9",
    "Sprint 1",
    None,
]

PROJECTS = [
    ("P1", "Card PAYMENTS", "PAY", "Funded", "Yes"),
    ("P2", "Web Shop", "WEB", "Paused", "No"),
    ("P3", "Cobweb, Ops and Q1 Guild", "OPS", None, "yes"),
    ("P4", "Équipe I\\O", "É", "Funded", None),
    ("P5", "Route 99 Upgrade", None, "Funded", "Yes"),
    ("P6", "Old payments", "OLD", "Closed", "No"),
    ("P7", "Older 配送", "OLD", "Closed", "Yes"),
    ("P8", "", None, None, None),
]
SQUAD_PROJECTS = [
    ("Payments", "PAY"),
    ("Payments", "PAY"),
    ("Payments", "OLD"),
    ("Web", "WEB"),
    ("Web", "PAY"),
    ("Ops", "LOST"),
    ("Nobody", "OPS"),
]
STATUS_LABELS = [
    ("Code Review", "In Review"),
    ("In Review", "In Review"),
    ("Accepted", "Done"),
    ("In Progress", "Staging"),
    ("done", "Accepted"),
    ("staging", "Work"),
    ("STAGING", "Staging"),
    ("Livré", "Done"),
]


def generate_edge_case_tables(
    seed: int = 0, tickets: int = 160
) -> dict[str, list[tuple]]:
    """Generate rows for every source table, with values in schema column order."""
    generator = _TrackerDataGenerator(seed, tickets)
    tables = {
        "issues": [
            (key, *generator.record()) for key in generator.keys[: -tickets // 10]
        ],
        "changelog": generator.changelog(),
        "issue_updates": generator.updates(),
        "incidents": generator.incidents(),
        "assignees": [("u1", "Kim"), ("u2", "Kim"), ("u3", None), ("u9", "D'Arcy")],
        "sprints": [
            (n, BASE_TIME + timedelta(a), BASE_TIME + timedelta(b))
            for n, a, b in SPRINTS
        ],
        "projects": PROJECTS,
        "squad_projects": SQUAD_PROJECTS,
        "status_labels": STATUS_LABELS,
    }
    return {**tables, "export_lines": generator.export(tables)}


class _TrackerDataGenerator:
    def __init__(self, seed: int, tickets: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        ticket_keys = [f"{self.pick(PREFIXES)}-{100 + n}" for n in range(tickets)]
        self.keys = [SKEWED_TICKET, "PAY", "-1", *ticket_keys]

    def moment(self) -> datetime:
        day = self.pick(
            [0, 2, 7, 13, 14, 20, 21, 34, 45, -3, *self.random.sample(range(55), 10)]
        )
        minute = self.pick(
            [0, 0, 0, 3, 9, 15, 27, 150, 360, 720, self.random.randrange(1440)]
        )
        return BASE_TIME + timedelta(
            day, minutes=minute, microseconds=self.pick([0] * 8 + [-1, 1])
        )

    def arrival(self, event_time: datetime) -> datetime:
        return event_time + timedelta(self.pick([0, 0, 0, 1, 7, 21, -1]))

    def key(self) -> str:
        return self.pick([SKEWED_TICKET, self.pick(self.keys), self.pick(self.keys)])

    def person(self) -> str | None:
        return self.pick(["u1", "u2", "u3", "u4", None])

    def record(self) -> tuple:
        return (
            self.pick(["Story", "Bug", "Task"]),
            self.pick(LABELS[:-1]),
            self.pick(["High", "Low", None]),
            self.pick([1, 2, 3, 5, 8, 0, -1, 2**31 - 1, None, None]),
            self.moment(),
            self.pick([self.moment(), None]),
            self.person(),
            self.pick(SPRINT_NAMES),
            self.pick(self.pick([COMMON_SQUADS, SQUADS])),
        )

    def delivered(self, rows: list[tuple]) -> list[tuple]:
        """Return the rows in random order with duplicates, including many copies of one row."""
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 10)
        )
        return self.random.sample(rows, len(rows))

    def changelog(self) -> list[tuple]:
        def pick_linked_key() -> str | None:
            return self.pick([*self.keys, "GONE-1", None])

        generators = {
            "status": lambda: self.pick(LABELS),
            "Status": lambda: "Done",
            "resolution": lambda: "Done",
            "assignee": self.person,
            "sprint": lambda: self.pick(SPRINT_NAMES),
            "description": lambda: self.pick(EDGE_CASE_TEXTS),
            **dict.fromkeys(["parent", "blocked_by", "duplicate_of"], pick_linked_key),
        }
        rows = [
            (0, SKEWED_TICKET, "status", "In Review", "Staging", BASE_TIME, BASE_TIME)
        ]
        for change_id in range(1, 14 * len(self.keys)):
            field = self.pick(
                ["status"] * 8 + ["assignee", "sprint", "parent", *generators]
            )
            generate, ts = generators[field], self.moment()
            rows.append(
                (
                    change_id,
                    self.key(),
                    field,
                    generate(),
                    generate(),
                    ts,
                    self.arrival(ts),
                )
            )
        return self.delivered(rows)

    def updates(self) -> list[tuple]:
        rows = []
        records = [self.record() for _ in range(3)] + [
            (None,) * len(TICKET_RECORD_COLUMNS)
        ]
        for update_id in range(2 * len(self.keys)):
            is_deleted = self.random.random() < 0.2
            ts = self.moment()
            record = records[-1] if is_deleted else self.pick([*records, self.record()])
            rows.append(
                (update_id, self.key(), *record, is_deleted, ts, self.arrival(ts))
            )
        return self.delivered(rows)

    def incidents(self) -> list[tuple]:
        def make_incident(number: int) -> tuple:
            project_and_sprint = self.pick([*PREFIXES, "OLD", None]), self.pick(
                SPRINT_NAMES
            )
            cause_key = self.pick([self.key(), None])
            return (
                f"INC{number}",
                *project_and_sprint,
                self.pick(["P1", None]),
                self.moment(),
                cause_key,
            )

        return self.delivered(
            [make_incident(number) for number in range(2 * len(self.keys))]
        )

    def export(self, tables: dict[str, list[tuple]]) -> list[tuple]:
        """Serialize tables to CSV lines, some malformed, spread over files with edge-case names."""
        lines = [("notes", "notes.csv", 1, "note"), ("notes", "notes.csv", 2, '"')]
        for source in SOURCES:
            file_names = [f"z {source.name}+50%.csv", f"_a/é={source.name}.csv", ""]
            line_counts = dict.fromkeys([*file_names, f"{source.name}-empty.csv"], 1)
            for file_name in line_counts:
                header = self.pick(["", BYTE_ORDER_MARK]) + ",".join(source.fields)
                lines.append((source.name, file_name, 1, header))
            offset = int("change_id" in SCHEMAS[source.name])
            rows = [
                row[offset : offset + len(source.fields)] for row in tables[source.name]
            ]
            if source.name == "issues":
                rows += [(self.key(), *self.record()) for _ in range(len(rows) // 3)]
            for row in rows:
                file_name = self.pick(file_names)
                line_counts[file_name] += 1
                lines.append(
                    (source.name, file_name, line_counts[file_name], self.line(row))
                )
        return [(index * 10**9, *line) for index, line in enumerate(lines)]

    def line(self, row: tuple) -> str:
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(map(self.cell, row))
        line = buffer.getvalue().removesuffix("\r\n").replace("\n", " ")
        malformed = [
            "",
            line[:-9],
            line + ",x",
            line.replace(",", ";"),
            f'"{line}',
            f" {line}",
        ]
        return self.pick(
            [line] * 100 + malformed + [line[line.index(",") :], line + "\r"]
        )

    def cell(self, value: object) -> object:
        if isinstance(value, datetime):
            iso = value.isoformat(timespec="seconds")
            invalid = [
                "2023-02-29T00:00:00Z",
                "2024-03-01T24:00:00Z",
                "2024-03-01T23:59:60",
                iso[:-3],
            ]
            return self.pick(
                [iso + "Z"] * 80 + [iso] * 10 + invalid + [iso + "z", iso + ".5", ""]
            )
        if isinstance(value, int):
            return self.pick([value] * 30 + ["+1", "1.0", " 1", "٣", 2**31, "-007"])
        return value
