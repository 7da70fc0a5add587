"""Overlap checks for new bookings and for updates to stored bookings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.functions.periods import IS_VALID_PERIOD
from rangebook.operators.intervals import (
    filter_valid_periods,
    with_overlap_count,
    with_overlap_flag,
)
from rangebook.operators.overlaps import min_overlapping_value
from rangebook.operators.relational import skew_join, with_match_flag


def with_conflicts(
    bookings: DataFrame,
    calendar: DataFrame,
    order_col: str,
    batch_cols: Sequence[str] = (),
) -> DataFrame:
    """Flag new bookings that overlap a stored booking or an earlier request for the same lab.

    ``hits_stored``: the booking overlaps one in ``calendar``. ``hits_batch``: it overlaps a
    booking with a lower ``order_col`` and the same ``batch_cols``, even if that one is flagged.
    """
    keys = [*batch_cols, "lab_id"]
    min_overlaps = min_overlapping_value(
        filter_valid_periods(bookings, keys), keys, order_col, order_col
    )
    flagged = with_overlap_flag(bookings, calendar, ["lab_id"], "hits_stored")
    return with_match_flag(
        flagged,
        min_overlaps.where(f"lowest < {order_col}").select(order_col),
        "hits_batch",
    )


def with_reschedule_conflicts(updates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Flag updated bookings that overlap stored ones, checking each update independently.

    ``hits_self``: overlaps the stored version of the same ``id``. ``hits_other``: overlaps any
    other stored booking.
    """
    previous = calendar.where(IS_VALID_PERIOD).selectExpr(
        "id", "struct(lab_id, start_time, end_time) AS _old"
    )
    with_counts = skew_join(
        with_overlap_count(updates, calendar, ["lab_id"], "_hits"),
        previous,
        "id",
        "left",
    )
    overlaps_self = f"""({IS_VALID_PERIOD} AND lab_id = _old.lab_id
               AND start_time < _old.end_time AND end_time > _old.start_time) IS TRUE"""
    flags = {
        "hits_self": F.expr(overlaps_self),
        "hits_other": F.expr(f"_hits > if({overlaps_self}, 1, 0)"),
    }
    return with_counts.withColumns(flags).drop("_hits", "_old")
