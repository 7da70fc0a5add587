"""Standalone ingestion stages over the full request log: parse types, fill defaults, assign ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Source, open_database
from rangebook.functions.literals import EXPLICIT_NULL, is_unparseable, parse_literal
from rangebook.model import ID, TABLES, TEXT
from rangebook.operators.relational import union_all
from rangebook.operators.scans import order_by_integer, with_row_number
from rangebook.sources.requests import INSERTABLE, read_log, select_distinct_requests
from rangebook.sources.store import open_store

# Target type of each column whose literals need parsing.
_PARSED_COLUMN_TYPES = {
    field.name: field.type
    for table in INSERTABLE
    for field in TABLES[table].supplied
    if field.type not in (ID, TEXT)
}


def ingest_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the literals of every insert and update into dates, timestamps and marks.

    ``unreadable`` is a sorted, comma-separated list of the columns that failed to parse. Requests
    with parse errors are written to ``unreadable_requests`` with their raw values.
    """
    requests = read_log(spark, data_dir).where("verb IN ('insert', 'update')")
    parsed_values = F.struct(
        *(
            parse_literal(name, data_type).alias(name)
            for name, data_type in _PARSED_COLUMN_TYPES.items()
        )
    )
    error_exprs = (
        f"if({is_unparseable(n, f'value.{n}')}, '{n}', NULL)"
        for n in sorted(_PARSED_COLUMN_TYPES)
    )
    typed_requests = (
        requests.dropDuplicates(["request_id"])
        .withColumn("value", parsed_values)
        .withColumn("unreadable", F.expr(f"concat_ws(',', {', '.join(error_exprs)})"))
    )
    store = open_store(spark, output_dir)
    parsed, unparseable = store.write_split(
        "typed_requests", typed_requests, "unreadable = ''"
    )
    store.commit(replace={"typed_requests": parsed, "unreadable_requests": unparseable})
    return store.read(parsed + unparseable).select(
        "request_id", "value.*", "unreadable"
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insert's resolved value and its origin for every column that has a default.

    ``origin`` is ``default`` for an omitted value, ``explicit_null``, or ``given``.
    """
    defaults = [
        (t, f.name, f.default)
        for t in INSERTABLE
        for f in TABLES[t].fields
        if f.default
    ]
    stack_args = ", ".join(
        f"'{table}', '{name}', {name}, '{value}'" for table, name, value in defaults
    )
    tables = sorted({table for table, _, _ in defaults})
    return (
        select_distinct_requests(read_log(spark, data_dir), "insert", *tables)
        .selectExpr(
            "request_id",
            "target_table",
            f"stack({len(defaults)}, {stack_args}) AS (of_table, column_name, literal, fallback)",
        )
        .where("of_table = target_table")
        .selectExpr(
            "request_id",
            "column_name",
            f"""CASE WHEN literal IS NULL THEN 'default'
                     WHEN literal = '{EXPLICIT_NULL}' THEN 'explicit_null'
                     ELSE 'given' END AS origin""",
            f"nullif(coalesce(literal, fallback), '{EXPLICIT_NULL}') AS filled_value",
        )
    )


def assign_ids(
    spark: SparkSession, data_dir: str, against: Source | None = None
) -> DataFrame:
    """Assign sequential ids to all inserts in request order, starting after each table's max id.

    Tables are read from ``against``, which defaults to the export containing the requests.
    """
    db = open_database(spark, against or data_dir)
    requests = select_distinct_requests(
        read_log(spark, data_dir), "insert", *INSERTABLE
    )
    requests = requests.select("request_id", "target_table")
    numbered = with_row_number(
        requests, ["target_table"], order_by_integer("request_id"), "position"
    )
    max_id_expr = "coalesce(max(id), 0) AS highest"
    max_ids = union_all(
        db.submitted(name).selectExpr(f"'{name}' AS target_table", max_id_expr)
        for name in INSERTABLE
    )
    return numbered.join(F.broadcast(max_ids), "target_table").selectExpr(
        "request_id", "target_table", "highest + position AS new_id"
    )
