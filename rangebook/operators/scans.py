"""Running totals and row numbers that avoid sorting a hot key in a single task.

A plain window shuffles all rows of a key to one task. These prefix scans split the sort order into
blocks instead. Each block is scanned independently, the block totals are scanned recursively, and
the resulting offsets are added to each block's rows. Block assignment is a pure function of the
row, so task retries are deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangebook.functions.periods import to_time_units
from rangebook.operators.skew import find_hot_keys
from rangebook.session import window_limit


@dataclass(frozen=True)
class Order:
    """A sort order, with coarse-to-fine ``blocks`` that partition the keys where ``cut`` is true."""

    columns: Sequence[Column | str]
    blocks: Sequence[Column] = ()
    cut: Column | bool = True

    def cut_for_hot_keys(self, df: DataFrame, keys: Sequence[str]) -> "Order":
        """Enable each block level only where a window partition of ``df`` would be too large.

        Blocks cost several shuffles. Most keys need none, and few blocks need further splitting.
        """
        limit = window_limit(df.sparkSession)
        blocks = []
        split_conditions = []
        for block in self.blocks:
            hot_keys = find_hot_keys(df, [*keys, *blocks], limit)
            if hot_keys is None:
                break
            parent_condition = split_conditions[-1] if split_conditions else F.lit(True)
            split_conditions.append(
                parent_condition & hot_keys.is_hot
                if hot_keys.complete
                else parent_condition
            )
            # The block is null for unsplit rows; wrapping it in a struct makes the join null-safe.
            blocks.append(F.struct(F.when(split_conditions[-1], block)))
        return Order(
            self.columns, blocks, split_conditions[0] if split_conditions else False
        )


def order_by_integer(column: str) -> Order:
    """Order by a 64-bit integer, in blocks of at most 2^24 entries for any value distribution."""
    return Order([column], [F.shiftright(column, 40), F.shiftright(column, 16)])


def order_by_timestamp(column: str) -> Order:
    """Order by a timestamp that is unique per key, using hour and second blocks."""
    return Order(
        [column], [to_time_units(column, "HOUR"), to_time_units(column, "SECOND")]
    )


def order_by_timestamp_with_ties(
    column: str, bucket: Column, *tiebreakers: str
) -> Order:
    """Order by a non-unique timestamp, then by ``tiebreakers``.

    Rows that share a hot timestamp are further split into blocks by the integer ``bucket``.
    """
    return Order(
        [column, *tiebreakers],
        [*order_by_timestamp(column).blocks, F.struct(column, bucket)],
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, excluding the current row.

    ``sums`` and ``maxima`` map output columns to SQL expressions. With no preceding rows, a sum
    is 0 and a maximum is null. The keys and the leading sort column must be non-null.
    """
    sums, maxima = sums or {}, maxima or {}
    block_cols = {f"_block{depth}": block for depth, block in enumerate(order.blocks)}
    sort_cols = {
        f"_sort{idx}": _to_column(column) for idx, column in enumerate(order.columns)
    }
    value_cols = {name: F.expr(expr) for name, expr in {**sums, **maxima}.items()}
    prepared = df.withColumns(
        {"_cut": F.lit(order.cut)} | block_cols | sort_cols | value_cols
    )
    scanned = _prefix_scan(
        prepared,
        list(keys),
        list(block_cols),
        list(sort_cols),
        list(sums),
        list(maxima),
    )
    return scanned.drop("_cut", *block_cols, *sort_cols)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _prefix_scan(
    df: DataFrame,
    keys: list[str],
    block_cols: list[str],
    sort_cols: list[str],
    sums: list[str],
    maxima: list[str],
) -> DataFrame:
    partition_cols = keys + block_cols
    passthrough_cols = [name for name in df.columns if name not in sums + maxima]
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_scan = df.select(
        *passthrough_cols,
        *(F.coalesce(F.sum(name).over(window), F.lit(0)).alias(name) for name in sums),
        *(F.max(name).over(window).alias(name) for name in maxima),
    )
    if not block_cols:
        return local_scan
    *parent_blocks, leaf_block = block_cols
    block_totals = (
        df.where("_cut")
        .groupBy("_cut", *partition_cols)
        .agg(
            *(F.sum(name).alias(f"_{name}") for name in sums),
            *(F.max(name).alias(f"_{name}") for name in maxima),
        )
    )
    block_offsets = _prefix_scan(
        block_totals,
        keys,
        parent_blocks,
        [leaf_block],
        [f"_{n}" for n in sums],
        [f"_{n}" for n in maxima],
    )
    return local_scan.join(block_offsets.drop("_cut"), partition_cols, "left").select(
        *passthrough_cols,
        *(F.expr(f"{name} + coalesce(_{name}, 0) AS {name}") for name in sums),
        *(F.expr(f"greatest({name}, _{name}) AS {name}") for name in maxima),
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    predicate: str = "true",
) -> DataFrame:
    """Number each key's rows that satisfy ``predicate`` consecutively from 1; others get null."""
    with_counts = with_preceding_aggregates(
        df, keys, order, sums={output_col: f"if({predicate}, 1, 0)"}
    )
    return with_counts.withColumn(
        output_col, F.expr(f"if({predicate}, {output_col} + 1, NULL)")
    )


def max_id(existing: DataFrame) -> Column:
    """Return the offset for new ids: the table's maximum id, or 0 if it is empty."""
    return existing.agg(F.expr("coalesce(max(id), 0)")).scalar()


def with_new_ids(
    df: DataFrame, existing: DataFrame, order: Order, predicate: str = "true"
) -> DataFrame:
    """Add a sequential ``id`` in the given order, starting after the maximum in ``existing``."""
    numbered = with_row_number(df, [], order, "id", predicate)
    return numbered.withColumn("id", F.col("id") + max_id(existing))
