"""Merge feeds of single-row updates into their tables as if they were applied sequentially.

The feeds come from ``parse_updates``. They may be heavily skewed towards one row, so a row's
updates are never collected in one place. ``order_by`` is the integer column that orders them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.model import BONUS_BOUNDS, MARK, Table
from rangebook.operators import constraints
from rangebook.operators.grading import (
    EARLY_FINISH_BONUS,
    add_early_bonus,
    can_add_early_bonus,
)
from rangebook.operators.relational import union_all
from rangebook.operators.scans import order_by_integer, with_preceding_aggregates
from rangebook.operators.verdicts import ACCEPTED, REJECTED, reject
from rangebook.sources.scratch import materialize


def validate_update_values(updates: DataFrame, table: Table) -> DataFrame:
    """Reject updates that violate a column's not-null, range or allowed-value constraint."""
    checks = [
        *constraints.null_checks(table),
        *constraints.range_checks(table),
        *constraints.choice_checks(table),
    ]
    applicable = (
        check for check in checks if f"sets_{check.column}" in updates.columns
    )
    return reject(
        updates, ((c.reason, f"sets_{c.column} AND {c.broken}") for c in applicable)
    )


def merge_latest(
    target: DataFrame,
    updates: DataFrame,
    columns: Sequence[str],
    order_by: str = "request_id",
) -> DataFrame:
    """Apply ``updates`` to ``target``, taking each column from the latest update that sets it."""
    latest = updates.groupBy("id").agg(
        *(
            F.expr(f"max_by({c}, if(sets_{c}, {order_by}, NULL)) AS new_{c}")
            for c in columns
        ),
        *(F.expr(f"any(sets_{c}) AS sets_{c}") for c in columns),
    )
    return target.join(latest, "id", "left").selectExpr(
        *(
            f"if(sets_{c}, new_{c}, {c}) AS {c}" if c in columns else c
            for c in target.columns
        )
    )


def validate_bonus_updates(
    updates: DataFrame, order_by: str = "request_id", apply_condition: str = "true"
) -> DataFrame:
    """Apply the early-finish rule to each bonus's updates in order, starting from ``initial``.

    An accepted update with a value resets the bonus, and each later update without one increments
    it, up to the maximum. The value before any update can therefore be derived from the last
    reset and the number of increments since, using two prefix scans instead of a loop.
    Updates that fail ``apply_condition`` are still validated but do not change the bonus. Updates
    that already have a ``reason`` are passed through.
    """
    accepted = updates.where(ACCEPTED)
    order = order_by_integer(order_by).cut_for_hot_keys(accepted, ["id"])
    increment = f"if({apply_condition} AND NOT sets_bonus_grade, 1, 0)"
    with_increments = with_preceding_aggregates(
        accepted, ["id"], order, {"_blanks": increment}
    )
    if order.blocks:
        with_increments = materialize(with_increments)
    reset = f"""if({apply_condition} AND {can_add_early_bonus("bonus_grade")},
                   struct({order_by}, bonus_grade + {EARLY_FINISH_BONUS} AS value, _blanks), NULL)"""
    base = "coalesce(_reset.value, initial)"
    max_increments = f"floor(({BONUS_BOUNDS[1]} - {base}) / {EARLY_FINISH_BONUS})"
    current_bonus = f"{base} + {EARLY_FINISH_BONUS} * least(_blanks - coalesce(_reset._blanks, 0), {max_increments})"
    claimed_bonus = F.expr(
        f"if(sets_bonus_grade, bonus_grade, CAST({current_bonus} AS {MARK}))"
    )
    claims = with_preceding_aggregates(
        with_increments, ["id"], order, maxima={"_reset": reset}
    )
    with_bonus = add_early_bonus(
        claims.withColumn("bonus_grade", claimed_bonus), is_early="true"
    )
    validated = reject(
        with_bonus, [("out_of_range", f"NOT ({can_add_early_bonus('claimed_bonus')})")]
    )
    return union_all(
        [validated.drop("_blanks", "_reset"), updates.where(REJECTED)]
    ).drop("initial")


def merge_bonuses(
    bonuses: DataFrame, applied: DataFrame, order_by: str = "request_id"
) -> DataFrame:
    """Merge the latest applied update from ``validate_bonus_updates`` into each bonus."""
    columns = ["bonus_grade", "claimed_bonus"]
    updates = applied.withColumns({f"sets_{c}": F.lit(True) for c in columns})
    return merge_latest(bonuses, updates, columns, order_by)
