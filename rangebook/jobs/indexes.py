"""Choose the file layout of stored tables, and rewrite them as they grow.

Exercises and grades are co-bucketed so that they join without a shuffle. Large tables are also
range-partitioned by id, so that a small batch reads only the ranges containing its parent rows.
"""

from collections.abc import Collection, Mapping
from functools import partial
from math import ceil
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.model import TABLES, Table
from rangebook.operators.relational import union_all
from rangebook.operators.skew import find_hot_keys
from rangebook.session import run_in_parallel, rows_per_file
from rangebook.sources.layout import (
    FILES_PER_BUCKET,
    MAX_RANGES,
    MAX_GROWTH_FACTOR,
    Layout,
)
from rangebook.sources.store import Store, Written, open_existing_store

BUCKET_COLUMNS = {"exercises": "id", "grades": "exercise_id"}

# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000


def index_store(
    spark: SparkSession, store_dir: str, tables: Collection[str] = ()
) -> DataFrame:
    """Rewrite all model tables, or the given ones, in a layout suited to their current size.

    This also compacts small files left by inserts and updates and, unlike a load, range-partitions
    tables with long text columns by id. The data is unchanged. Exercises and grades are always
    rewritten together. The result has each table's ``row_count``, ``files`` and new layout.
    """
    store, table_names = open_existing_store(spark, store_dir), set(tables or TABLES)
    if table_names & BUCKET_COLUMNS.keys():
        table_names |= BUCKET_COLUMNS.keys()
    stored_tables = {
        name: store[name] for name in TABLES if name in table_names and name in store
    }
    if not stored_tables:
        raise ValueError(f"{store_dir} holds none of these model tables")
    n_rows = {name: rows.count() for name, rows in stored_tables.items()}
    written = write_tables(store, stored_tables, n_rows, move_texts=True)
    store.commit(replace=written)
    return union_all(
        store[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "count(DISTINCT _metadata.file_path) AS files",
            f"{table.layout.buckets} AS buckets",
            f"{table.layout.ids_per_range}L AS ids_per_range",
        )
        for name, table in written.items()
    )


def write_tables(
    store: Store,
    tables: Mapping[str, DataFrame],
    n_rows: Mapping[str, int],
    move_texts: bool = False,
) -> dict[str, Written]:
    """Write full model tables in parallel, choosing a layout for each, without committing.

    As in a load, tables with long text columns skip range partitioning to avoid shuffling the
    text, unless ``move_texts`` is set.
    """
    layouts = {name: Layout() for name in TABLES if name in tables}
    for name in layouts:
        if move_texts or not TABLES[name].has_long_text:
            exercises_layout = layouts.get("exercises")
            layouts[name] = choose_layout(
                TABLES[name], tables[name], n_rows[name], exercises_layout
            )
    write_tasks = (
        partial(store.write, name, tables[name], layout)
        for name, layout in layouts.items()
    )
    return dict(zip(layouts, run_in_parallel(store.spark, write_tasks)))


def choose_layout(
    table: Table, rows: DataFrame, n_rows: float, exercises: Layout | None
) -> Layout:
    """Choose a layout for about ``n_rows`` rows, given the ``exercises`` table's layout, if any."""
    spark = rows.sparkSession
    n_files = ceil(n_rows / rows_per_file(spark))
    n_buckets = 0
    if table.name == "exercises":
        min_buckets = min(spark.sparkContext.defaultParallelism, max(n_files, 4))
        n_buckets = min(
            max(min_buckets, ceil(n_files / FILES_PER_BUCKET)), _MAX_BUCKETS
        )
    elif table.name in BUCKET_COLUMNS and exercises:
        cobucketed_layout = Layout(BUCKET_COLUMNS[table.name], exercises.buckets)
        n_buckets = (
            exercises.buckets if _fits_buckets(cobucketed_layout, rows, n_rows) else 0
        )
    n_ranges = (
        min(n_files // max(n_buckets, 1), MAX_RANGES) if table.key == ("id",) else 1
    )
    ids_per_range = ceil(_estimate_id_span(rows) / n_ranges) if n_ranges > 1 else 0
    return Layout(
        BUCKET_COLUMNS[table.name] if n_buckets else None, n_buckets, ids_per_range
    )


def choose_append_layout(
    stored_layout: Layout, rows: DataFrame, n_rows: float
) -> Layout:
    """Choose the layout for appended rows, dropping bucketing if they do not fit the buckets."""
    return (
        stored_layout
        if _fits_buckets(stored_layout, rows, n_rows)
        else Layout(ids_per_range=stored_layout.ids_per_range)
    )


def _fits_buckets(layout: Layout, rows: DataFrame, n_rows: float) -> bool:
    """Return whether every bucket fits in one task, based on the row count and key skew."""
    target_rows_per_bucket = FILES_PER_BUCKET * rows_per_file(rows.sparkSession)
    if not layout.buckets or n_rows <= target_rows_per_bucket:
        return True
    fits_on_average = (
        n_rows <= MAX_GROWTH_FACTOR * target_rows_per_bucket * layout.buckets
    )
    return fits_on_average and not find_hot_keys(
        rows, [layout.bucket_by], target_rows_per_bucket
    )


def _estimate_id_span(rows: DataFrame, n_quantiles: int = 20) -> int:
    """Estimate the id span from the median gap between quantiles, so outlier gaps are ignored."""
    probabilities = [i / n_quantiles for i in range(n_quantiles + 1)]
    (quantiles,) = rows.agg(F.percentile_approx("id", probabilities)).first()
    gaps = (
        [upper - lower for lower, upper in zip(quantiles, quantiles[1:])]
        if quantiles
        else [0]
    )
    return min(int(median(gaps)) * n_quantiles, 2**62)
