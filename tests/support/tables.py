"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import re
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rangebook.plain_sql import get_plain_sql, with_definitions
from rangebook.sources.export import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(4,2)": pa.decimal128(4, 2),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after midnight on 2026-03-08, a New York DST start date."""
    return datetime(2026, 3, 8) + timedelta(hours=hours)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    fields = [field.split() for field in re.split(r",\s", schema.strip())]
    records = [
        r if isinstance(r, dict) else dict(zip((n for n, _ in fields), r)) for r in rows
    ]

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [record.get(name) for record in records]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table({name: build_column(name, data_type) for name, data_type in fields})


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_request(
    request_id: int, verb: str, table: str, statement: int | None = None, **given
) -> dict:
    """Build a request log row. The statement id defaults to the request id."""
    header = {
        "request_id": request_id,
        "statement_id": statement or request_id,
        "issued_at": timestamp_at(0),
    }
    return header | {"verb": verb, "target_table": table} | given


def write_export(folder: Path, **inputs: list) -> str:
    """Write a Parquet export with the given rows. Omitted inputs are written as empty tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, inputs.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_input_files(folder: Path, **inputs: list) -> str:
    """Append one Parquet part file to each given input of a directory-based export."""
    for name, schema in SCHEMAS.items():
        input_dir = folder / f"{name}.parquet"
        input_dir.mkdir(parents=True, exist_ok=True)
        if name in inputs:
            part_index = len(list(input_dir.iterdir()))
            pq.write_table(
                make_arrow_table(schema, inputs[name]),
                input_dir / f"part-{part_index}.parquet",
            )
    return str(folder)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_with_floats(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, preserving row order.

    Decimals are converted to floats so that expected grades can be plain numeric literals.
    """
    rows = collect_tuples(result.selectExpr(*columns) if columns else result)
    return [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]


def collect_multiset(result: DataFrame | pa.Table | list) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(result if isinstance(result, list) else collect_tuples(result))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against an export's input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared SQL definitions and return its rows."""
    return collect_tuples(run_sql(data_dir, with_definitions(sql)))


def assert_matches_plain_sql(
    result: DataFrame | pa.Table, query: Callable, data_dir: str
) -> None:
    """Assert that column names, types and rows match the result of the query's plain SQL."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, get_plain_sql(query))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    extra = collect_multiset(actual) - collect_multiset(expected)
    missing = collect_multiset(expected) - collect_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:5]}, missing {list(missing)[:5]}"
