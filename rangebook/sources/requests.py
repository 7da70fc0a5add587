"""The request log: rows of insert, update and delete statements, with values as raw text.

Requests apply in ``request_id`` order, and the rows of one statement share a ``statement_id``.
A null means that the value was omitted; the text ``NULL`` is an explicit null.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.functions.literals import is_unparseable, parse_literal
from rangebook.functions.text import is_one_of
from rangebook.model import ID, TABLES, TEXT, Field
from rangebook.sources.export import SCHEMAS, read_input

# The tables that the log writes to and, for updates, the columns that it can set.
INSERTABLE = (
    "students",
    "exercises",
    "reports",
    "grades",
    "bonus_grades",
    "lab_reservations",
)
UPDATABLE = {
    "grades": ("exercise_grade", "report_grade"),
    "bonus_grades": ("bonus_grade",),
    "reports": ("status",),
    "lab_reservations": ("lab_id", "instructor_id", "start_time", "end_time"),
}
DELETABLE = (
    "instructors",
    "laboratories",
    "vms",
    "student_groups",
    "students",
    "exercises",
    "reports",
)

# A replay also applies statements to the catalogue tables, which may use these extra columns.
CATALOGUE_INSERTABLE = tuple(name for name in TABLES if name not in INSERTABLE)
CATALOGUE_DELETABLE = ("attack_scenarios", "cves")
CATALOGUE_COLUMNS = """
    cve_id bigint, reference string, name string, ip string, level string, type string,
    description string, needed_time string"""

REPLAYABLE = {
    "insert": INSERTABLE + CATALOGUE_INSERTABLE,
    "update": tuple(UPDATABLE),
    "delete": DELETABLE + CATALOGUE_DELETABLE,
}

# The log column that holds each table's id, either as the request's target or as a foreign key.
TARGET_ID_COLUMNS = {
    "instructors": "instructor_id",
    "laboratories": "lab_id",
    "vms": "vm_id",
    "student_groups": "group_id",
    "students": "student_id",
    "exercises": "exercise_id",
    "reports": "report_id",
    "grades": "grade_id",
    "bonus_grades": "bonus_id",
    "lab_reservations": "reservation_id",
    "attack_scenarios": "attack_scenario_id",
    "cves": "cve_id",
}

_HEADER_COLUMNS = ("request_id", "statement_id", "issued_at")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full request log of an export, including duplicates."""
    return read_input(spark, data_dir, "write_requests")


def read_log_with_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log with ``CATALOGUE_COLUMNS``, which are null where a file lacks them."""
    schema = f"{SCHEMAS['write_requests']}, {CATALOGUE_COLUMNS}"
    return spark.read.schema(schema).parquet(f"{data_dir}/write_requests.parquet")


def log_column(field: Field) -> str:
    """Return the name of the log column that holds a field's value."""
    return TARGET_ID_COLUMNS[field.parent] if field.parent else field.name


def filter_requests(log: DataFrame, verb: str, *tables: str) -> DataFrame:
    """Filter the log by verb and target tables."""
    return log.where(f"verb = '{verb}' AND {is_one_of('target_table', tables)}")


def select_distinct_requests(log: DataFrame, verb: str, *tables: str) -> DataFrame:
    """Apply ``filter_requests`` and deduplicate by ``request_id``."""
    return filter_requests(log, verb, *tables).dropDuplicates(["request_id"])


def parse_inserts(requests: DataFrame, table: str, *extra_exprs: str) -> DataFrame:
    """Parse inserts into rows of ``table`` without an id, using defaults for omitted values."""
    fields = [field for field in TABLES[table].supplied if field.name != "id"]
    defaults = {
        f.name: F.expr(f"coalesce({f.name}, '{f.default}')")
        for f in fields
        if f.default
    }
    renamed = {f.name: F.col(log_column(f)) for f in fields if log_column(f) != f.name}
    return _parse_fields(requests.withColumns(defaults | renamed), fields, *extra_exprs)


def parse_updates(requests: DataFrame, table: str, *extra_exprs: str) -> DataFrame:
    """Parse updates into a target ``id`` and new values, each with a ``sets_<column>`` flag."""
    fields = [TABLES[table][name] for name in UPDATABLE[table]]
    flags = (f"{f.name} IS NOT NULL AS sets_{f.name}" for f in fields)
    return _parse_fields(
        requests, fields, f"{TARGET_ID_COLUMNS[table]} AS id", *flags, *extra_exprs
    )


def build_target_id_expr(tables: Iterable[str]) -> str:
    """Build the SQL expression for the target id of an update or delete on one of ``tables``."""
    cases = " ".join(
        f"WHEN '{table}' THEN {TARGET_ID_COLUMNS[table]}" for table in tables
    )
    return f"CASE target_table {cases} END"


def parse_deletes(requests: DataFrame, tables: Iterable[str] = DELETABLE) -> DataFrame:
    """Parse deletes into a ``target_table`` and a ``target_id``."""
    return requests.selectExpr(
        *_HEADER_COLUMNS, "target_table", f"{build_target_id_expr(tables)} AS target_id"
    )


def _parse_fields(
    requests: DataFrame, fields: list[Field], *extra_exprs: str
) -> DataFrame:
    """Parse field literals. ``typed_in`` keeps the raw text, and ``reason`` flags parse errors."""
    parsed_columns = [field.name for field in fields if field.type not in (ID, TEXT)]
    values = [
        (
            field.name
            if field.type == ID
            else parse_literal(field.name, field.type).alias(field.name)
        )
        for field in fields
    ]
    raw_values = [F.struct(*parsed_columns).alias("typed_in")] if parsed_columns else []
    parse_failed = (
        " OR ".join(is_unparseable(f"typed_in.{name}", name) for name in parsed_columns)
        or "false"
    )
    return requests.select(
        *_HEADER_COLUMNS, *map(F.expr, extra_exprs), *values, *raw_values
    ).withColumn("reason", F.expr(f"if({parse_failed}, 'unreadable', NULL)"))
