"""Aggregates over all periods that overlap a given period, such as their minimum id.

A sweep line cannot compute these because a minimum cannot be retracted when a period ends, and a
self-join is quadratic for dense periods. Instead, each period is exploded into O(log n) cells and
aggregated per cell. Inputs must have non-null keys and ``end_time > start_time``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangebook.operators.intervals import (
    count_endpoints,
    explode_endpoints,
    with_overlap_count,
)
from rangebook.operators.relational import skew_join
from rangebook.operators.scans import order_by_timestamp, with_preceding_aggregates
from rangebook.sources.scratch import materialize


def min_overlapping_value(
    periods: DataFrame, keys: Sequence[str], group_col: str, value_expr: str
) -> DataFrame:
    """Return the ``lowest`` value per ``group_col`` over its own and all overlapping periods.

    Null values are ignored, and groups with no non-null result are omitted.
    """
    projected = periods.selectExpr(
        *keys, group_col, f"{value_expr} AS lowest", "start_time", "end_time"
    )
    cells = _with_cells(projected, keys)
    cell_keys = [*keys, "_cell", "_role"]
    min_value = F.expr("min(lowest) AS lowest")
    per_cell = (
        _flip_roles(cells).where("lowest IS NOT NULL").groupBy(cell_keys).agg(min_value)
    )
    return (
        skew_join(cells.drop("lowest"), per_cell, cell_keys)
        .groupBy(group_col)
        .agg(min_value)
    )


def find_cross_location_overlaps(
    periods: DataFrame, keys: Sequence[str], location_col: str
) -> DataFrame:
    """For each period, find overlapping periods with the same key but a different location.

    The result has ``id``, the keys, the number of ``overlaps`` and the minimum overlapping id as
    ``first_id``. Periods with no such overlap are omitted.

    The count is the difference of two sweeps. The minimum id is looked up once per distinct time
    slot: of the two locations with the lowest ids, at least one differs from the period's own.
    """
    projected = periods.select(*keys, "id", location_col, "start_time", "end_time")
    overlapping = materialize(
        with_overlap_count(projected, projected, keys, "anywhere").where("anywhere > 1")
    )
    overlap_counts = with_overlap_count(
        overlapping, overlapping, [*keys, location_col], "here"
    )
    conflicts = materialize(overlap_counts.where("anywhere > here"))

    slot_keys = [*keys, "start_time", "end_time"]
    cell_keys = [*keys, "_cell", "_role"]
    cells = _with_cells(
        materialize(_lowest_two_locations(conflicts, slot_keys, location_col)), keys
    )
    per_cell = _lowest_two_locations(_flip_roles(cells), cell_keys, location_col)
    per_slot = (
        _lowest_two_locations(
            skew_join(cells.drop("id", location_col), per_cell, cell_keys),
            slot_keys,
            location_col,
        )
        .groupBy(slot_keys)
        .agg(
            F.expr(f"min_by({location_col}, id) AS first_place"),
            F.expr("min(id) AS first_id"),
            F.expr("max(id) AS second_id"),
        )
    )
    return skew_join(conflicts, per_slot, slot_keys).selectExpr(
        "id",
        *keys,
        "anywhere - here AS `overlaps`",
        f"if({location_col} = first_place, second_id, first_id) AS first_id",
    )


def _lowest_two_locations(
    df: DataFrame, group_cols: Sequence[str], location_col: str
) -> DataFrame:
    """Compute the minimum ``id`` per location and keep the two lowest in each group."""
    per_location = df.groupBy(*group_cols, location_col).agg(F.expr("min(id) AS id"))
    row_num = F.row_number().over(Window.partitionBy(*group_cols).orderBy("id"))
    return (
        per_location.withColumn("standing", row_num)
        .where("standing <= 2")
        .drop("standing")
    )


def _with_start_ranks(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each key's distinct start times from 0 and map every period to a range of ranks.

    A period covers the ranks ``_own`` to ``_past - 1``. ``_inside`` is true if it starts while an
    earlier period is still active.
    """
    order = order_by_timestamp("at").cut_for_hot_keys(explode_endpoints(periods), keys)
    sums = {"rank": "if(starts > 0, 1, 0)", "running": "starts - ends"}
    ranks = materialize(
        with_preceding_aggregates(count_endpoints(periods, keys), keys, order, sums)
    )
    start_ranks = ranks.selectExpr(
        *keys, "at AS start_time", "rank AS _own", "running > ends AS _inside"
    )
    end_ranks = ranks.selectExpr(*keys, "at AS end_time", "rank AS _past")
    return skew_join(
        skew_join(periods, start_ranks, [*keys, "start_time"]),
        end_ranks,
        [*keys, "end_time"],
    )


def _with_cells(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each period into O(log n) segment tree cells, turning overlap into an equi-join.

    Two periods overlap if they share a start or one starts inside the other. The starts inside a
    period form a rank range, which is decomposed into aligned blocks of 2^level ranks (role 1).
    Each start belongs to one such block per level (role -1). Two periods overlap if and only if
    they share a ``_cell`` with opposite ``_role`` values, where role 0 matches itself. Aggregating
    over overlapping periods therefore reduces to a per-cell aggregation followed by a lookup.
    """
    levels = _with_start_ranks(periods, keys).selectExpr(
        "*",
        """explode(sequence(0, length(bin(greatest(if(_inside, _own, 0), _past - _own - 1))) - 1))
           AS _level""",
    )
    start_block = "(shiftright(_own, _level) + 1)"
    end_block = "shiftright(_past, _level)"
    cells = levels.selectExpr(
        "*",
        f"""stack(4,
             0, if(_level = 0, _own, NULL),
            -1, if(_inside, shiftright(_own, _level), NULL),
             1, if({start_block} < {end_block} AND {start_block} & 1 = 1, {start_block}, NULL),
             1, if({start_block} < {end_block} AND {end_block} & 1 = 1, {end_block} - 1, NULL)
        ) AS (_role, _block)""",
    )
    valid_cells = cells.where("_block IS NOT NULL")
    return materialize(
        valid_cells.selectExpr(
            *periods.columns, "_role", "_block * 64 + _level AS _cell"
        )
    )


def _flip_roles(cells: DataFrame) -> DataFrame:
    return cells.withColumn("_role", F.negative("_role"))
