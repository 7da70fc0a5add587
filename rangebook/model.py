"""Schema definitions for the lab's 14 tables.

Loading, validation, data quality checks and delete propagation are all driven by these
definitions, so adding a column constraint or foreign key requires no other change.
"""

from dataclasses import dataclass
from enum import Enum

# Allowed values for scenario difficulty, scenario category and report status.
LEVELS = ("advanced", "intermediate", "beginner")
SCENARIO_TYPES = (
    "web",
    "network",
    "privilege_escalation",
    "active_directory",
    "password",
    "crypto",
    "forensics",
)
STATUSES = ("submitted", "under_review", "graded")

# Inclusive (min, max) bounds for marks and stored bonuses.
MARK_BOUNDS = (0, 20)
BONUS_BOUNDS = (-5, 5)

# Spark SQL data types.
ID = "bigint"
TEXT = "string"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
DURATION = "interval hour to second"
MARK = "decimal(4,2)"


class OnDelete(Enum):
    """Referential action applied to a child row when its parent is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set null"
    SET_DEFAULT = "set default"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. A ``derived`` column is computed on write, never supplied."""

    name: str
    type: str
    required: bool = False
    default: str | None = None
    max_length: int | None = None
    unique: bool = False
    choices: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    after: str | None = None
    parent: str | None = None
    on_delete: OnDelete | None = None
    derived: bool = False

    @property
    def is_long_text(self) -> bool:
        return self.type == TEXT and not self.max_length and not self.choices


@dataclass(frozen=True)
class Table:
    """A table schema: its columns and primary key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def supplied(self) -> list[Field]:
        """The non-derived fields, which a writer provides."""
        return [field for field in self.fields if not field.derived]

    @property
    def published(self) -> list[Field]:
        """The fields exposed to downstream systems. ``claimed_bonus`` is internal."""
        return [field for field in self.fields if field.name != "claimed_bonus"]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def has_long_text(self) -> bool:
        return any(field.is_long_text for field in self.fields)


def _foreign_key(
    name: str, parent: str, on_delete: OnDelete, required: bool = False
) -> Field:
    return Field(name, ID, required=required, parent=parent, on_delete=on_delete)


def _link_table(name: str, asset_table: str) -> Table:
    fields = (
        _foreign_key(
            "id_attack_scenario", "attack_scenarios", OnDelete.CASCADE, required=True
        ),
        _foreign_key("id_asset", asset_table, OnDelete.CASCADE, required=True),
    )
    return Table(name, fields, key=("id_attack_scenario", "id_asset"))


_ID_FIELD = Field("id", ID, required=True)
_NAME_FIELDS = (
    Field("first_name", TEXT, required=True, max_length=32),
    Field("last_name", TEXT, required=True, max_length=32),
)
_PERIOD_FIELDS = (
    Field("start_time", TIMESTAMP, required=True),
    Field("end_time", TIMESTAMP, required=True, after="start_time"),
)

_TABLES_IN_DEPENDENCY_ORDER = (
    Table("instructors", (_ID_FIELD, *_NAME_FIELDS, Field("date_birth", DATE))),
    Table(
        "laboratories",
        (
            _ID_FIELD,
            Field("reference", TEXT, required=True, max_length=32, unique=True),
        ),
    ),
    Table(
        "cves",
        (
            _ID_FIELD,
            Field("reference", TEXT, required=True, max_length=32, unique=True),
            Field("name", TEXT, required=True, max_length=32, unique=True),
        ),
    ),
    Table(
        "student_groups",
        (_ID_FIELD, _foreign_key("instructor_id", "instructors", OnDelete.SET_NULL)),
    ),
    Table(
        "attack_scenarios",
        (
            _ID_FIELD,
            Field("level", TEXT, required=True, choices=LEVELS),
            Field("type", TEXT, required=True, choices=SCENARIO_TYPES),
            Field("description", TEXT, required=True),
            Field("needed_time", DURATION, required=True),
            _foreign_key(
                "instructor_id", "instructors", OnDelete.CASCADE, required=True
            ),
        ),
    ),
    Table(
        "vms",
        (
            _ID_FIELD,
            Field("ip", TEXT, required=True, max_length=45, unique=True),
            _foreign_key("lab_id", "laboratories", OnDelete.CASCADE),
        ),
    ),
    Table(
        "lab_reservations",
        (
            _ID_FIELD,
            _foreign_key("lab_id", "laboratories", OnDelete.CASCADE),
            _foreign_key("instructor_id", "instructors", OnDelete.CASCADE),
            *_PERIOD_FIELDS,
        ),
    ),
    Table(
        "students",
        (
            _ID_FIELD,
            *_NAME_FIELDS,
            Field("date_birth", DATE, required=True),
            _foreign_key("group_id", "student_groups", OnDelete.SET_NULL),
        ),
    ),
    _link_table("attack_scenario_cves", "cves"),
    _link_table("attack_scenario_vms", "vms"),
    Table(
        "exercises",
        (
            _ID_FIELD,
            _foreign_key("group_id", "student_groups", OnDelete.SET_NULL),
            _foreign_key(
                "attack_scenario_id",
                "attack_scenarios",
                OnDelete.CASCADE,
                required=True,
            ),
            _foreign_key("vm_id", "vms", OnDelete.SET_NULL),
            *_PERIOD_FIELDS,
        ),
    ),
    Table(
        "reports",
        (
            _ID_FIELD,
            _foreign_key("exercise_id", "exercises", OnDelete.CASCADE, required=True),
            _foreign_key("submitted_by", "students", OnDelete.CASCADE, required=True),
            Field("content", TEXT, required=True),
            Field("submitted_at", TIMESTAMP, required=True),
            Field("status", TEXT, required=True, default="submitted", choices=STATUSES),
        ),
    ),
    Table(
        "bonus_grades",
        (
            _ID_FIELD,
            _foreign_key("student_id", "students", OnDelete.CASCADE, required=True),
            _foreign_key("exercise_id", "exercises", OnDelete.CASCADE, required=True),
            Field("bonus_grade", MARK, required=True, default="0", bounds=BONUS_BOUNDS),
            # The originally submitted bonus; null until the early-finish rule has been applied.
            Field("claimed_bonus", MARK, derived=True),
        ),
    ),
    Table(
        "grades",
        (
            _ID_FIELD,
            _foreign_key("exercise_id", "exercises", OnDelete.CASCADE, required=True),
            Field(
                "exercise_grade", MARK, required=True, default="0", bounds=MARK_BOUNDS
            ),
            _foreign_key("report_id", "reports", OnDelete.SET_DEFAULT, required=True),
            Field("report_grade", MARK, default="0", bounds=MARK_BOUNDS),
            Field("final_grade", MARK, derived=True),
        ),
    ),
)

# Topological order: every table comes after the tables it references.
TABLES = {table.name: table for table in _TABLES_IN_DEPENDENCY_ORDER}
