"""Replay inserts and updates for every table except bookings, once row lifetimes are resolved."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.model import TABLES
from rangebook.operators import merges
from rangebook.operators.grading import (
    add_early_bonus,
    early_exercises,
    with_final_grade,
)
from rangebook.operators.relational import (
    skew_join,
    have_same_rows,
    union_all,
    with_match_flag,
)
from rangebook.operators.scans import Order, order_by_integer, with_row_number
from rangebook.operators.validation import check_values
from rangebook.operators.verdicts import ACCEPTED, reject
from rangebook.replay.lifetimes import RequestKinds, candidate_rows
from rangebook.sources.requests import UPDATABLE, filter_requests, parse_updates
from rangebook.sources.revisions import Edit
from rangebook.sources.scratch import materialize

# As in SQL, an update or delete that matches no row is a no-op rather than an error.
IS_ERROR = "reason <> 'not_found'"

# SQL sort key for applying updates: by statement, then by request.
REQUEST_ORDER = "struct(turn, request_id)"


def mark_failed_statements(validated: DataFrame) -> DataFrame:
    """Mark the non-error rows of each statement that contains an error as ``statement_failed``."""
    flagged = with_match_flag(
        validated, validated.where(IS_ERROR).select("turn").distinct(), "_failed"
    )
    reason_expr = (
        f"if(_failed AND ({IS_ERROR}) IS NOT TRUE, 'statement_failed', reason)"
    )
    return flagged.withColumn("reason", F.expr(reason_expr)).drop("_failed")


def validate_inserts(db: Database, log: DataFrame, name: str) -> DataFrame:
    """Validate a table's inserts and add a rejection ``reason``. Overlaps are not checked yet."""
    rows = candidate_rows(log, name, "absent", "repeats")
    if name == "grades":
        rows = with_final_grade(rows)
    elif name == "bonus_grades":
        timing_tables = ("exercises", "attack_scenarios")
        candidate_tables = {
            table: union_all([db[table], candidate_rows(log, table)])
            for table in timing_tables
        }
        early_finishes = early_exercises(db.with_tables(**candidate_tables))
        rows = with_match_flag(rows, early_finishes.select("exercise_id"), "is_early")
        rows = add_early_bonus(
            rows, "is_early AND NOT array_contains(absent, 'exercise_id')"
        )
    validated = reject(
        check_values(rows, TABLES[name]), [("unknown_parent", "size(absent) > 0")]
    )
    validated = validated.withColumn("reason", F.coalesce("reason", "repeats")).drop(
        "repeats"
    )
    return mark_failed_statements(materialize(validated))


class ReplayResult(NamedTuple):
    """A table's inserted rows, the edit that applies its updates, and the per-request verdicts."""

    inserted: DataFrame | None
    edit: Edit | None
    verdicts: DataFrame


def replay_table(
    db: Database, log: DataFrame, name: str, kinds: RequestKinds
) -> ReplayResult:
    """Replay a table's inserts and updates. Deletes are applied separately."""
    rows, inserted, verdicts = db[name], None, []
    if ("insert", name) in kinds:
        verdicts.append(inserts := validate_inserts(db, log, name))
        inserted = inserts.where(ACCEPTED).select(TABLES[name].columns)
        rows = rows.unionByName(inserted)
    if ("update", name) not in kinds:
        return ReplayResult(inserted, None, union_all(verdicts))
    updates = parse_updates(
        filter_requests(log, "update", name), name, "turn", "absent"
    )
    updates = reject(updates, [("not_found", "id IS NULL OR size(absent) > 0")])
    if name == "bonus_grades":
        updates = mark_failed_statements(_validate_bonus_statements(rows, updates))
    else:
        updates = mark_failed_statements(
            materialize(merges.validate_update_values(updates, TABLES[name]))
        )
    reasons = union_all(
        df.select("request_id", "reason") for df in (*verdicts, updates)
    )
    applied = updates.where(ACCEPTED)
    return ReplayResult(
        inserted,
        Edit(applied.select("id"), partial(_merge_updates, name, applied)),
        reasons,
    )


def _merge_updates(name: str, applied: DataFrame, rows: DataFrame) -> DataFrame:
    if name == "bonus_grades":
        return merges.merge_bonuses(rows, applied, REQUEST_ORDER)
    merged = merges.merge_latest(rows, applied, UPDATABLE[name], REQUEST_ORDER)
    return with_final_grade(merged) if name == "grades" else merged


def _validate_bonus_statements(bonuses: DataFrame, updates: DataFrame) -> DataFrame:
    """Validate bonus updates, rolling back the points from valid rows of failed statements.

    A rollback changes the totals that later updates see, so validation repeats until the set of
    rolled-back statements converges. A batch of single-row statements needs only one pass.
    """
    matched = skew_join(
        updates, bonuses.selectExpr("id", "bonus_grade AS initial"), "id", "left"
    )
    request_block = F.struct("turn", F.shiftright("request_id", 16))
    order = Order(
        ["turn", "request_id"], [*order_by_integer("turn").blocks, request_block]
    )
    numbered = with_row_number(
        matched, ["id"], order.cut_for_hot_keys(updates, ["id"]), "place"
    )
    matched = materialize(reject(numbered, [("not_found", "initial IS NULL")]))
    rolled_back = matched.select("turn").limit(0)
    while True:
        flagged = with_match_flag(matched, rolled_back, "is_undone")
        validated = materialize(
            merges.validate_bonus_updates(flagged, "place", "NOT is_undone")
        )
        prev_rolled_back = rolled_back
        rolled_back = (
            validated.groupBy("turn")
            .agg(F.expr(f"any({IS_ERROR}) AND any({ACCEPTED}) AS is_undone"))
            .where("is_undone")
            .select("turn")
        )
        if have_same_rows(rolled_back, prev_rolled_back):
            return validated
