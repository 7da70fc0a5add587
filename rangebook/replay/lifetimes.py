"""Resolve when rows are inserted and deleted within a batch of the request log.

Inserts and deletes depend on each other: an insert fails if its parent was deleted, and a delete
fails while a grade references a report that it would remove. Ids and foreign keys are known up
front, however, so every possible cascade can be precomputed. The rest is a fixed-point iteration:
assume a set of failed statements, derive all row lifetimes from it, and revalidate. A verdict
depends only on earlier ones, so this converges to the serial result in as many passes as the
longest chain of dependent statements. The first pass validates the deletes, and the inserts whose
parent is new or could be deleted. Later passes revalidate only those that depend directly on a
verdict that just changed. All other requests are validated once.

An insert also fails if it violates a unique constraint. Inserts with a potential conflict are
revalidated in every pass; see ``claims``.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.model import TABLES
from rangebook.operators.deletes import TARGET_KEY, find_existing_targets, trace_deletes
from rangebook.operators.relational import skew_join, union_all, with_match_flag
from rangebook.operators.scans import order_by_integer, with_preceding_aggregates
from rangebook.operators.validation import check_values
from rangebook.operators.verdicts import REJECTED
from rangebook.replay.claims import (
    unique_keys_by_reason,
    find_conflicting_claims,
    find_failed_claims,
)
from rangebook.session import run_in_parallel
from rangebook.sources import requests
from rangebook.sources.requests import filter_requests
from rangebook.sources.scratch import materialize, materialize_all

# Sentinel turns (statement positions in the log): the insert turn of a pre-existing row, and the
# delete turn of a row that is never deleted.
ALWAYS, NEVER = -(2**63) + 1, 2**63 - 1

# Tables whose inserts can affect the outcome of statements on other tables.
_TRACKED_TABLES = (
    "students",
    "exercises",
    "reports",
    "grades",
    *requests.CATALOGUE_INSERTABLE,
)
_BOOKINGS_TABLE = "lab_reservations"
_ROW_KEY = ["table_name", "row_id"]
_FAILURE_COLUMNS = ["request_id", "turn", "verb"]
_IS_NOT_YET_INSERTED = "born IS NULL OR born >= turn"
_IS_ROW_DELETE = "effect = 'deleted' AND asset_id IS NULL"

# The (verb, table) pairs present in a batch. All other combinations are skipped.
RequestKinds = Collection[tuple[str, str]]


class _Reference(NamedTuple):
    """A column through which one kind of request references a row of the table ``into``."""

    verb: str
    target: str
    column: str
    log_column: str
    into: str


@dataclass(frozen=True)
class Lifetimes:
    """The resolved outcome of the inserts and deletes in a batch.

    ``log`` has three extra columns: ``absent`` lists the columns that reference a row missing at
    the request's turn, ``repeats`` is the rejection reason for a unique constraint violation,
    and ``blocked`` flags deletes that are blocked by a grade.
    ``deaths`` holds each deleted target's delete turn (``died``), and ``effects`` its cascade.
    """

    log: DataFrame
    deaths: DataFrame
    effects: DataFrame


class _Pass(NamedTuple):
    """Inputs to one validation pass over the row references in ``parents`` and ``deletes``.

    ``threats`` holds the grades that can block the deletes, and ``excused`` those removed by the
    same statement. ``doomed`` holds the targets whose deletion would remove a parent or a blocking
    grade, and ``causes`` all delete requests for those targets.
    """

    parents: DataFrame
    deletes: DataFrame
    threats: DataFrame
    excused: DataFrame
    doomed: DataFrame
    causes: DataFrame

    def faults(self, failed_turns: DataFrame) -> DataFrame:
        """Return orphaned inserts and blocked deletes, assuming only ``failed_turns`` fail."""
        row_deletions = _row_delete_turns(
            self.doomed, _target_delete_turns(self.causes, failed_turns)
        )
        if self.deletes.isEmpty():
            return _find_missing_references(
                self.parents, failed_turns, row_deletions
            ).select(_FAILURE_COLUMNS)
        row_deletions = materialize(row_deletions)
        blocked = _find_blocked_deletes(
            self.deletes, self.threats, self.excused, failed_turns, row_deletions
        )
        return (
            _find_missing_references(self.parents, failed_turns, row_deletions)
            .select(_FAILURE_COLUMNS)
            .union(blocked)
        )

    def next_to(self, changed_turns: DataFrame) -> "_Pass | None":
        """Return the subset of this pass that depends on ``changed_turns``, or None if empty."""
        affected_rows = _semi_join(
            self.doomed, _semi_join(self.causes, changed_turns, ["turn"]), TARGET_KEY
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return _semi_join(df, affected_rows, _ROW_KEY).union(
                _semi_join(df, changed_turns.toDF("born"), ["born"])
            )

        parents, blockers = materialize_all(
            _semi_join(self.parents, filter_affected(self.parents), ["request_id"]),
            _semi_join(self.threats, filter_affected(self.threats), TARGET_KEY),
        )
        row_keys = parents.select(_ROW_KEY).union(blockers.select(_ROW_KEY))
        if row_keys.isEmpty():
            return None
        deletes, cascade_rows = materialize_all(
            _semi_join(self.deletes, blockers, TARGET_KEY),
            _semi_join(self.doomed, row_keys, _ROW_KEY),
        )
        removed_blockers = _semi_join(self.excused, blockers, TARGET_KEY)
        root_deletes = _semi_join(self.causes, cascade_rows, TARGET_KEY)
        return _Pass(
            parents, deletes, blockers, removed_blockers, cascade_rows, root_deletes
        )


class _UniqueConflicts(NamedTuple):
    """Conflicting unique key ``claims``, with their ``doomed`` and ``causes`` as in ``_Pass``."""

    claims: DataFrame
    doomed: DataFrame
    causes: DataFrame

    def losers(self, failed_turns: DataFrame) -> DataFrame:
        """Return the unique constraint violations, assuming only ``failed_turns`` fail."""
        row_deletions = _row_delete_turns(
            self.doomed, _target_delete_turns(self.causes, failed_turns)
        )
        claim_lifetimes = skew_join(
            with_match_flag(self.claims, failed_turns, "stillborn"),
            row_deletions,
            _ROW_KEY,
            "left",
        )
        held_until = F.expr(f"if(stillborn, NULL, coalesce(died, {NEVER}))")
        return find_failed_claims(claim_lifetimes.withColumn("held_until", held_until))


def resolve_lifetimes(db: Database, log: DataFrame, kinds: RequestKinds) -> Lifetimes:
    """Resolve the inserts and deletes in ``log``, which must have ``turn`` and ``new_id``."""
    candidate_db = _with_all_inserts(db, log, kinds)
    deletes = requests.parse_deletes(
        log.where("verb = 'delete'"), requests.REPLAYABLE["delete"]
    )
    targets = find_existing_targets(
        candidate_db, deletes, (name for verb, name in kinds if verb == "delete")
    )
    references, effects, invalid_turns = run_in_parallel(
        db.spark,
        [
            partial(_find_referenced_rows, candidate_db, log, kinds),
            partial(trace_deletes, candidate_db, targets),
            partial(_find_invalid_inserts, log, kinds),
        ],
    )
    blockers = _find_delete_blockers(effects, log)
    at_risk_parents, blockers, removed_blockers = materialize_all(
        _find_at_risk_parents(references, effects),
        blockers,
        _find_removed_blockers(blockers, effects, references),
    )
    root_deletes = references.where("verb = 'delete'").withColumnRenamed(
        "row_id", "target_id"
    )
    cascade_rows = effects.where(_IS_ROW_DELETE).select(*TARGET_KEY, *_ROW_KEY)
    full_pass = _Pass(
        at_risk_parents,
        root_deletes,
        blockers,
        removed_blockers,
        cascade_rows,
        root_deletes,
    )
    conflicts = _find_unique_conflicts(candidate_db, kinds, full_pass)
    failed_turns, fk_violations, unique_violations = _settle(
        full_pass, conflicts, invalid_turns
    )

    target_deletions = _target_delete_turns(root_deletes, failed_turns)
    blocked = fk_violations.where("verb = 'delete'")
    missing_refs = _find_missing_references(
        references, failed_turns, _row_delete_turns(cascade_rows, target_deletions)
    )
    applied_effects = skew_join(effects, target_deletions, TARGET_KEY, "left_semi")
    return Lifetimes(
        *materialize_all(
            _annotate_log(log, missing_refs, blocked, unique_violations),
            target_deletions,
            applied_effects,
        )
    )


def candidate_rows(log: DataFrame, table_name: str, *extra_columns: str) -> DataFrame:
    """Return the rows that a table's insert requests would add, each with its ``turn``."""
    inserts = filter_requests(log, "insert", table_name)
    return requests.parse_inserts(
        inserts, table_name, "turn", "new_id AS id", *extra_columns
    )


def _find_unique_conflicts(
    possible: Database, kinds: RequestKinds, full_pass: _Pass
) -> _UniqueConflicts | None:
    """Return the rows that share a unique key value, or None if there are no conflicts."""
    table_names = [
        name
        for verb, name in kinds
        if verb == "insert" and unique_keys_by_reason(TABLES[name])
    ]
    if not table_names:
        return None
    claims = find_conflicting_claims({name: possible[name] for name in table_names})
    claims = materialize(claims.withColumn("turn", F.expr(f"coalesce(turn, {ALWAYS})")))
    if claims.isEmpty():
        return None
    # Link rows have no id, so their deletion is not tracked here. This is safe because a link is
    # only deleted along with a parent, and a deleted parent is never reinserted.
    cascade_rows = materialize(_semi_join(full_pass.doomed, claims, _ROW_KEY))
    return _UniqueConflicts(
        claims,
        cascade_rows,
        materialize(_semi_join(full_pass.causes, cascade_rows, TARGET_KEY)),
    )


def _settle(
    full_pass: _Pass, conflicts: _UniqueConflicts | None, invalid_turns: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Revalidate requests until the set of failed turns converges.

    Return the failed turns (including ``invalid_turns``), the foreign key violations and the
    unique constraint violations.
    """
    missing_parent_turns = full_pass.parents.where(_IS_NOT_YET_INSERTED).select("turn")
    assumed_failed = materialize(invalid_turns.union(missing_parent_turns).distinct())
    fk_violations = materialize(full_pass.faults(assumed_failed))
    while True:
        unique_violations = conflicts.losers(assumed_failed) if conflicts else None
        failure_dfs = (
            df.select("turn")
            for df in (invalid_turns, fk_violations, unique_violations)
            if df is not None
        )
        failed_turns = union_all(failure_dfs).distinct()
        changed_turns = (
            failed_turns.union(assumed_failed)
            .groupBy("turn")
            .count()
            .where("count = 1")
            .select("turn")
        )
        assumed_failed, changed_turns = materialize_all(failed_turns, changed_turns)
        if changed_turns.isEmpty():
            return assumed_failed, fk_violations, unique_violations
        if next_pass := full_pass.next_to(changed_turns):
            recheck_ids = next_pass.parents.select("request_id").union(
                next_pass.deletes.select("request_id")
            )
            unaffected = skew_join(
                fk_violations, recheck_ids, "request_id", "left_anti"
            )
            fk_violations = materialize(
                unaffected.unionByName(next_pass.faults(assumed_failed))
            )
        elif not conflicts:
            return assumed_failed, fk_violations, unique_violations


def _semi_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    return skew_join(left, right.select(*on).distinct(), on, "left_semi")


def _with_all_inserts(db: Database, log: DataFrame, kinds: RequestKinds) -> Database:
    """Add all candidate rows to the tables. Bookings are emptied, as their parents can change."""
    insert_tables = (
        name for verb, name in kinds if verb == "insert" and name != _BOOKINGS_TABLE
    )
    tables = {
        name: union_all([db[name], candidate_rows(log, name)]) for name in insert_tables
    }
    return db.with_tables(**tables, **{_BOOKINGS_TABLE: db[_BOOKINGS_TABLE].limit(0)})


def _find_invalid_inserts(log: DataFrame, kinds: RequestKinds) -> DataFrame:
    """Return the turns of inserts into tracked tables that fail regardless of database state."""
    table_names = (name for name in _TRACKED_TABLES if ("insert", name) in kinds)
    rejected_dfs = (
        check_values(candidate_rows(log, name), TABLES[name]).where(REJECTED)
        for name in table_names
    )
    return materialize(
        union_all(df.select("turn") for df in (log.limit(0), *rejected_dfs)).distinct()
    )


def _iter_references() -> Iterator[_Reference]:
    for name in requests.REPLAYABLE["delete"]:
        yield _Reference("delete", name, "id", requests.TARGET_ID_COLUMNS[name], name)
    for name in requests.UPDATABLE:
        if name != _BOOKINGS_TABLE:
            yield _Reference(
                "update", name, "id", requests.TARGET_ID_COLUMNS[name], name
            )
    for name in requests.REPLAYABLE["insert"]:
        for field in TABLES[name].foreign_keys:
            log_column = requests.log_column(field)
            yield _Reference("insert", name, field.name, log_column, field.parent)
            if field.name in requests.UPDATABLE.get(name, ()):
                yield _Reference("update", name, field.name, log_column, field.parent)


def _find_referenced_rows(
    possible: Database, log: DataFrame, kinds: RequestKinds
) -> DataFrame:
    """Return each row that a request references, with its insert turn (``born``), if any."""
    ref_specs = [
        ref for ref in _iter_references() if (ref.verb, ref.target) in kinds
    ] or list(_iter_references())
    stack_args = ", ".join(
        f"'{ref.column}', '{ref.into}', "
        f"if(verb = '{ref.verb}' AND target_table = '{ref.target}', {ref.log_column}, NULL)"
        for ref in ref_specs
    )
    references = log.selectExpr(
        "request_id",
        "turn",
        "verb",
        "target_table",
        f"stack({len(ref_specs)}, {stack_args}) AS (column_name, table_name, row_id)",
    )
    insert_turns = union_all(
        possible[name].selectExpr(
            f"'{name}' AS table_name",
            "id AS row_id",
            f"coalesce({'turn' if 'turn' in possible[name].columns else 'NULL'}, {ALWAYS}) AS born",
        )
        for name in sorted({ref.into for ref in ref_specs})
    )
    return materialize(
        skew_join(
            references.where("row_id IS NOT NULL"), insert_turns, _ROW_KEY, "left"
        )
    )


def _find_at_risk_parents(references: DataFrame, effects: DataFrame) -> DataFrame:
    """Return the parents of tracked inserts, excluding pre-existing rows no delete can affect."""
    deletable_rows = effects.where(_IS_ROW_DELETE).select(_ROW_KEY).distinct()
    parents = with_match_flag(
        filter_requests(references, "insert", *_TRACKED_TABLES),
        deletable_rows,
        "is_doomed",
    )
    return parents.where(f"is_doomed OR born IS DISTINCT FROM {ALWAYS}").drop(
        "is_doomed"
    )


def _find_delete_blockers(effects: DataFrame, log: DataFrame) -> DataFrame:
    """Return the grades that block a delete while they exist, with their insert turn (``born``)."""
    new_grades = filter_requests(log, "insert", "grades").selectExpr(
        "new_id AS row_id", "turn AS born"
    )
    blockers = effects.where("effect = 'blocking'").join(new_grades, "row_id", "left")
    return blockers.withColumn("born", F.expr(f"coalesce(born, {ALWAYS})"))


def _target_delete_turns(deletes: DataFrame, failed_turns: DataFrame) -> DataFrame:
    """Return the turn of each target's first successful delete after its insertion."""
    applied = skew_join(deletes.where("born < turn"), failed_turns, "turn", "left_anti")
    return applied.groupBy(*TARGET_KEY).agg(F.expr("min(turn) AS died"))


def _row_delete_turns(
    cascade_rows: DataFrame, target_deletions: DataFrame
) -> DataFrame:
    """Return the earliest turn at which each row is deleted, directly or by cascade."""
    return (
        skew_join(cascade_rows, target_deletions, TARGET_KEY)
        .groupBy(_ROW_KEY)
        .agg(F.expr("min(died) AS died"))
    )


def _find_missing_references(
    references: DataFrame, failed_turns: DataFrame, row_deletions: DataFrame
) -> DataFrame:
    """Return the references to rows that do not exist at the request's turn."""
    ref_lifetimes = skew_join(
        with_match_flag(references, failed_turns.toDF("born"), "stillborn"),
        row_deletions,
        _ROW_KEY,
        "left",
    )
    return ref_lifetimes.where(f"{_IS_NOT_YET_INSERTED} OR stillborn OR died < turn")


def _find_removed_blockers(
    blockers: DataFrame, effects: DataFrame, references: DataFrame
) -> DataFrame:
    """Return each target's blockers that the statement at ``turn`` deletes via another target."""
    deletes = references.where("verb = 'delete'").selectExpr(
        "target_table", "row_id", "turn"
    )
    target_deletes, other_deletes = (
        deletes.distinct().toDF("target_table", id_column, "turn")
        for id_column in ("target_id", "other")
    )
    grade_deletes = effects.where("effect = 'deleted' AND table_name = 'grades'")
    other_targets = grade_deletes.selectExpr(
        "target_table", "target_id AS other", "row_id"
    )
    removable = skew_join(blockers, other_targets, ["target_table", "row_id"])
    target_pairs = removable.select(*TARGET_KEY, "other").distinct()
    same_statement_pairs = skew_join(
        skew_join(target_deletes, target_pairs, TARGET_KEY),
        other_deletes,
        other_deletes.columns,
    )
    return skew_join(removable, same_statement_pairs, target_pairs.columns).select(
        *TARGET_KEY, *_ROW_KEY, "born", "turn"
    )


def _find_blocked_deletes(
    deletes: DataFrame,
    blockers: DataFrame,
    removed_blockers: DataFrame,
    failed_turns: DataFrame,
    row_deletions: DataFrame,
) -> DataFrame:
    """Return the deletes whose target has more blocking grades than their statement removes."""

    def with_delete_turn(grades: DataFrame) -> DataFrame:
        stored = skew_join(grades, failed_turns.toDF("born"), "born", "left_anti")
        grade_lifetimes = skew_join(stored, row_deletions, _ROW_KEY, "left")
        return grade_lifetimes.withColumn(
            "died", F.expr(f"coalesce(died, {NEVER})")
        ).where("born < died")

    events = [
        with_delete_turn(blockers).selectExpr(
            *TARGET_KEY, "stack(2, born, 1, died, -1) AS (turn, change)"
        ),
        with_delete_turn(removed_blockers)
        .where("born < turn AND turn <= died")
        .selectExpr("*", "1 AS excused"),
        deletes,
    ]
    turn_totals = union_all(events).groupBy(*TARGET_KEY, "turn")
    turn_totals = materialize(
        turn_totals.agg(
            F.expr("sum(change) AS change"), F.count("excused").alias("excused")
        )
    )
    order = order_by_integer("turn").cut_for_hot_keys(turn_totals, TARGET_KEY)
    blocked_turns = with_preceding_aggregates(
        turn_totals, TARGET_KEY, order, sums={"living": "change"}
    )
    blocked_turns = blocked_turns.where("living > excused").select(*TARGET_KEY, "turn")
    return skew_join(deletes, blocked_turns, blocked_turns.columns).select(
        _FAILURE_COLUMNS
    )


def _annotate_log(
    log: DataFrame,
    missing_refs: DataFrame,
    blocked: DataFrame,
    unique_violations: DataFrame | None,
) -> DataFrame:
    missing_by_request = missing_refs.groupBy("request_id").agg(
        F.expr("collect_set(column_name) AS absent")
    )
    annotated = log.join(missing_by_request, "request_id", "left").withColumn(
        "absent", F.expr("coalesce(absent, array())")
    )
    if unique_violations is None:
        annotated = annotated.withColumn("repeats", F.lit(None).cast("string"))
    else:
        annotated = annotated.join(unique_violations.drop("turn"), "request_id", "left")
    return with_match_flag(annotated, blocked.select("request_id"), "blocked")
