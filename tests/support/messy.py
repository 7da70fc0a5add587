"""Generate a small random export with frequent invalid values, ties and key collisions.

All data is synthetic. Id cardinality is low so that rows often share keys, and some ids are
negative or very large. Each foreign key is skewed: one hot key gets about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from rangebook.model import LEVELS, SCENARIO_TYPES, STATUSES
from rangebook.sources.requests import (
    DELETABLE,
    INSERTABLE,
    TARGET_ID_COLUMNS,
    UPDATABLE,
)

NAMES = [
    "Ada",
    "ADA",
    " Ada ",
    "Émile",
    "ÉMILE",
    "Emile",
    "李",
    "",
    "Bo" + " " * 40,
    "𝒜" * 32,
]
BAD_NAMES = [None, "x" * 33, "Bo" + " " * 30 + "\t", "𝒜" * 33]
BUDGETS = ["1:00", "01:30", " 02:00:00 ", "0:30:30", "24:00:00", "24:00", "3:00:00"]
BAD_BUDGETS = [
    None,
    "",
    "24:00:01",
    "1:60",
    "001:00",
    "1:00\n",
    "\t1:00",
    "１:00",
    "-1:00",
    "0:00",
]
BAD_NUMBERS = [
    "NULL",
    "null",
    " NULL",
    "",
    "12,5",
    "1e1",
    ".5",
    "5.",
    "99.995",
    "-0.005",
    "20.005",
]
BAD_NUMBERS += ["99.994", "1\n", "٣", "1" * 50, "-6.01", "4.5", "5", "7"]
BAD_DAYS = [
    "NULL",
    "",
    "2005-02-29",
    "0000-01-01",
    "2004-1-5",
    "2004",
    "2004-01-05 00:00",
]
BAD_TIMES = [
    "NULL",
    "",
    "2026-03-08",
    "2026-03-08 24:00",
    "2026-03-08T09:00",
    "2026-02-30 09:00",
]
BAD_TIMES += [
    "2026-03-08 09:00:60",
    "2026-03-08  09:00",
    "2026-03-08 09:00Z",
    "2026-03-08 9:00",
]


class _MessyDataGenerator:
    def __init__(self, seed: int, dirt: float):
        self.random = random.Random(seed)
        self.dirt = dirt
        self.ids: dict[str, list[int]] = {}

    def mostly(self, clean_values, dirty_values):
        return self.random.choice(
            dirty_values if self.random.random() < self.dirt else clean_values
        )

    def new_ids(self, table: str, count: int, first: int = 0) -> list[int]:
        offsets = [0, 0, -300, 70_000, 2**41]
        self.ids[table] = [
            first + n + self.random.choice(offsets) * 10 for n in range(count)
        ]
        return self.ids[table]

    def pointer(self, table: str) -> int | None:
        ids = self.ids[table]
        return self.mostly(
            ids[:1] if self.random.random() < 1 / 3 else ids, [None, 987_654]
        )

    def period(self) -> tuple[datetime | None, datetime | None]:
        choice = self.random.choice
        day = choice(
            [datetime(2026, 3, 8), datetime(2026, 3, 8), datetime(2026, 4, 30)]
        )
        start = day + timedelta(
            minutes=30 * self.random.randrange(choice([12, 100, 3000]))
        )
        start += timedelta(microseconds=choice([0, 0, 0, 0, 1, 500_000]))
        offsets = [0, 0, 0, -1, 1]
        durations = [
            timedelta(minutes=30 * n, microseconds=choice(offsets)) for n in range(1, 6)
        ]
        end = start + self.mostly(
            durations, [timedelta(hours=h) for h in (0, -1, 30, 30, 24 * 40)]
        )
        return self.mostly([(start, end)], [(None, end), (start, None), (start, end)])

    def mark(self) -> Decimal | None:
        valid_grades = [0, 20, 19, Decimal(self.random.randrange(2001)) / 100] + [
            Decimal("10.01"),
            10,
        ]
        return self.mostly(
            valid_grades,
            [None, None, Decimal("20.01"), Decimal("-0.01"), Decimal("99.99")],
        )

    def person(self) -> tuple:
        birth_date = self.mostly(
            [date(2004, 1, 5), date(2004, 2, 29), date(1500, 1, 1)], [None]
        )
        return (
            self.mostly(NAMES, BAD_NAMES),
            self.mostly(NAMES[:4], BAD_NAMES),
            birth_date,
        )

    def code(self, asset_id: int) -> str | None:
        edge_cases = ["A", "a", "A ", "A" + " " * 50, "A" + " " * 60, None, "y" * 46]
        return (
            self.random.choice(edge_cases)
            if self.random.random() < 3 * self.dirt
            else f"c{asset_id}"
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 10) + rows[:1] * 5
        self.random.shuffle(rows)
        return rows

    def tables(self) -> dict[str, list]:
        sample_value = self.mostly
        sample_fk = self.pointer
        new_ids = self.new_ids
        inputs = {
            "instructors": [(i, *self.person()) for i in new_ids("instructors", 12)]
        }
        inputs["student_groups"] = [
            (i, sample_fk("instructors")) for i in new_ids("student_groups", 14)
        ]
        inputs["students"] = [
            (i, *self.person(), sample_fk("student_groups"))
            for i in new_ids("students", 50)
        ]
        inputs["attack_scenarios"] = [
            (
                i,
                sample_value(LEVELS, [None, "Advanced", "advanced "]),
                sample_value(SCENARIO_TYPES[:4], [None, "", "all"]),
                sample_value(["text", ""], [None, "text"]),
                sample_value(BUDGETS, BAD_BUDGETS),
                sample_fk("instructors"),
            )
            for i in new_ids("attack_scenarios", 12)
        ]
        ids_by_asset_type = {
            "laboratory": new_ids("laboratories", 8),
            "vm": new_ids("vms", 20, first=100),
            "cve": new_ids("cves", 15, first=200),
            "VM": [400, 401],
        }
        inputs["lab_assets"] = [
            (
                i,
                asset_type,
                self.code(i),
                self.code(i),
                self.code(i),
                sample_fk("laboratories"),
            )
            for asset_type, ids in ids_by_asset_type.items()
            for i in ids
        ]
        valid_targets = [("vm", "vms"), ("cve", "cves")]
        invalid_targets = [("vm", "cves"), ("x", "vms")]
        link_targets = [sample_value(valid_targets, invalid_targets) for _ in range(45)]
        inputs_to_duplicate = {
            "scenario_links": [
                (sample_fk("attack_scenarios"), k, sample_fk(t))
                for k, t in link_targets
            ],
            "exercises": [
                (
                    i,
                    sample_fk("student_groups"),
                    sample_fk("attack_scenarios"),
                    sample_fk("vms"),
                )
                + self.period()
                for i in new_ids("exercises", 260)
            ],
            "lab_reservations": [
                (i, sample_fk("laboratories"), sample_fk("instructors"), *self.period())
                for i in new_ids("lab_reservations", 160)
            ],
        }
        inputs_to_duplicate |= self._assessments()
        inputs_to_duplicate["write_requests"] = self.requests()
        return inputs | {
            name: self.with_copies(rows) for name, rows in inputs_to_duplicate.items()
        }

    def _assessments(self) -> dict[str, list]:
        sample_value = self.mostly
        sample_fk = self.pointer
        reports = [
            (
                i,
                sample_fk("exercises"),
                sample_fk("students"),
                sample_value(["", 'a\n"b" 𝒜'], [None]),
                self.period()[1],
                sample_value(STATUSES, [None, "Graded", ""]),
            )
            for i in self.new_ids("reports", 220)
        ]
        grades = []
        for i in self.new_ids("grades", 200):
            report_id, exercise_id, *_ = self.random.choice(reports[:130])
            exercise_id = sample_value(
                [exercise_id], [sample_fk("exercises"), exercise_id, exercise_id]
            )
            grades.append(
                (
                    i,
                    exercise_id,
                    self.mark(),
                    sample_value([report_id], [None]),
                    self.mark(),
                )
            )
        bonuses = [
            (
                i,
                sample_fk("students"),
                sample_fk("exercises"),
                sample_value(
                    [0, 0, 1.25, 4, -6, -3], [None, 5, 4.5, -6.01, 7, 99.99, -99.99]
                ),
            )
            for i in self.new_ids("bonus_grades", 260)
        ]
        return {"reports": reports, "grades": grades, "bonus_grades": bonuses}

    def requests(self, num_statements: int = 420) -> list[dict]:
        """Generate interleaved statements, many referencing rows inserted by other statements."""
        operations = [
            ("insert", table) for table in (*INSERTABLE, "lab_reservations")
        ] * 3
        operations += [("update", table) for table in UPDATABLE] * 5
        operations += [("delete", table) for table in DELETABLE[4:]] * 2
        operations += [("INSERT", "grades"), ("insert", "vms")]
        statements = [
            (n, *self.random.choice(operations)) for n in range(num_statements)
        ]
        statements += [
            (self.random.uniform(0, num_statements), "delete", t)
            for t in DELETABLE[:4] * 2
        ]
        request_specs = sorted(
            (time + self.random.uniform(0, 3), 5000 - index, verb, table)
            for index, (time, verb, table) in enumerate(statements)
            for _ in range(self.random.choice([1, 1, 1, 2, 3]))
        )
        for table in INSERTABLE:
            self.ids[table] += [max(self.ids[table]) + n for n in range(1, 30)] * 2
        return [
            self._request(
                n * 9_000 + (2**41 if n > len(request_specs) / 2 else -(10**6)),
                *spec[1:],
            )
            for n, spec in enumerate(request_specs)
        ]

    def _request(
        self, request_id: int, statement_id: int, verb: str, table: str
    ) -> dict:
        sample_value = self.mostly
        choice = self.random.choice
        timestamp_format = choice(["%Y-%m-%d %H:%M", " %Y-%m-%d %H:%M:%S "])
        start, end = (
            time and time.strftime(timestamp_format) for time in self.period()
        )
        omitted = [None] * (verb == "update")
        grade_literals = [
            None,
            "15",
            " +9.995 ",
            "-0.004",
            "20.0049",
            "007.5",
            "0." + "3" * 60,
        ]
        return {
            "request_id": request_id,
            "statement_id": statement_id,
            "issued_at": datetime(2026, 3, 7, 23)
            + timedelta(hours=self.random.randrange(60)),
            "verb": verb,
            "target_table": table,
            **{
                col: self.pointer(name)
                for name, col in TARGET_ID_COLUMNS.items()
                if name != "cves"
            },
            "first_name": sample_value(NAMES, [*BAD_NAMES, "NULL"]),
            "last_name": sample_value(NAMES, [*BAD_NAMES, "NULL"]),
            "date_birth": sample_value(
                ["2004-02-29", " 0001-01-01 ", "1582-10-10"], [*BAD_DAYS, None]
            ),
            "start_time": sample_value([start, start, *omitted], BAD_TIMES),
            "end_time": sample_value([end, end, *omitted], BAD_TIMES),
            "submitted_at": sample_value([end, "9999-12-31 23:59:59"], BAD_TIMES),
            "content": sample_value(["", " text\n𝒜 "], [None, "NULL"]),
            "status": sample_value([*STATUSES, None], ["NULL", "Graded", " graded"]),
            "exercise_grade": sample_value(grade_literals, BAD_NUMBERS),
            "report_grade": sample_value([*grade_literals, "NULL"], BAD_NUMBERS),
            "bonus_grade": sample_value(
                [None, None, None, "0", "-6", "3.995", "2.25"], BAD_NUMBERS
            ),
        }


def make_messy_inputs(seed: int, dirt: float = 0.08) -> dict[str, list]:
    """Generate rows for every input; ``dirt`` is the approximate error rate per column."""
    return _MessyDataGenerator(seed, dirt).tables()
