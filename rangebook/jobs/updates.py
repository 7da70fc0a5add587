"""Update stored grades and bonuses, committing a new version that rewrites only affected files."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.functions.marks import weighted_grade
from rangebook.jobs.workspace import Workspace
from rangebook.model import TABLES
from rangebook.operators.grading import (
    VALID_MARKS,
    awarded_bonuses,
    roll_up_totals,
    valid_grades,
    with_final_grade,
)
from rangebook.operators.merges import (
    validate_update_values,
    validate_bonus_updates,
    merge_bonuses,
    merge_latest,
)
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.verdicts import ACCEPTED, REJECTED, reject
from rangebook.operators.writes import (
    OnError,
    Selection,
    WriteRejected,
    validate_update,
    build_overwrite_edit,
)
from rangebook.plans.results.leaderboards import group_totals, rank_groups
from rangebook.session import run_in_parallel
from rangebook.sources.requests import TARGET_ID_COLUMNS, UPDATABLE, parse_updates
from rangebook.sources.revisions import Edit
from rangebook.sources.scratch import materialize, scratch_scope
from rangebook.sources.store import Store

# Default moderation: add 1.5 points to the exercise grade.
RAISE_EXERCISE_MARK = {"exercise_grade": "exercise_grade + 1.50"}

DEFAULT_MODERATION = "moderation"

# Columns whose previous values an update depends on. A late-arriving update must roll them back.
_STATEFUL_COLUMNS = {"grades": (), "bonus_grades": ("bonus_grade", "claimed_bonus")}

_NOT_FOUND = ("not_found", "before IS NULL")
_GRADE_COLUMNS = ("exercise_grade", "report_grade", "final_grade")


def on_advanced_scenarios(db: Database) -> Selection:
    """Select the exercises that use an advanced scenario (the default moderation filter)."""
    advanced = db.table("attack_scenarios", "level = 'advanced'").selectExpr(
        "id AS scenario"
    )
    exercises = db.keyed("exercises", "exercise_id", "attack_scenario_id AS scenario")
    return skew_join(exercises, advanced, "scenario", "left_semi").select("exercise_id")


def update_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    where: Selection | Callable[[Database], Selection] = on_advanced_scenarios,
    assignments: Mapping[str, Column | str] = RAISE_EXERCISE_MARK,
    on_error: OnError | str = OnError.QUARANTINE,
    name: str = DEFAULT_MODERATION,
) -> DataFrame:
    """Apply a moderation to the grades matching ``where`` and recompute their final grades.

    Returns the current state of every valid grade with its outcome: ``untouched``, ``updated`` or
    ``rejected`` (left unchanged). Rejected changes are written to ``<name>_quarantine``. In abort
    mode, any rejection raises ``WriteRejected`` and no grades are changed.

    Each ``name`` is applied only once per store, so reruns are idempotent and every new moderation
    needs a unique name. DataFrame and lambda conditions cannot be identified across runs, so they
    always require an explicit name.
    """
    is_anonymous = isinstance(where, DataFrame) or "<lambda>" in repr(where)
    if name == DEFAULT_MODERATION and is_anonymous:
        raise ValueError("A moderation by a frame or a lambda needs a name of its own")
    workspace = Workspace(spark, data_dir, output_dir)
    store = workspace.store
    journals = (f"{name}_changes", f"{name}_quarantine")
    marker = f"moderation {name}"
    signature = f"{assignments} where {getattr(where, '__name__', where)}"
    if store.marks.get(marker, signature) != signature:
        raise ValueError(f"The name {name} was already used for {store.marks[marker]}")
    if marker not in store.marks:
        db = _with_valid_grades(workspace.db)
        selection = where if isinstance(where, Selection) else where(db)
        validated = validate_update(db, "grades", selection, assignments)
        accepted, rejected = store.write_split(journals[0], validated, ACCEPTED)
        if OnError(on_error) is OnError.ABORT and rejected.folders:
            raise WriteRejected("grades", store.read(rejected))
        db = db.edited(
            grades=build_overwrite_edit(
                store.read(accepted.select(TABLES["grades"].columns))
            )
        )
        db.commit_to(
            store,
            replace=dict(zip(journals, (accepted, rejected))),
            marks={marker: signature},
        )
    outcomes = union_all(store[journal] for journal in journals).selectExpr(
        "id", f"if({ACCEPTED}, 'updated', 'rejected') AS outcome"
    )
    moderated = store["grades"].join(outcomes, "id", "left")
    return moderated.selectExpr(
        "id", "coalesce(outcome, 'untouched') AS outcome", *_GRADE_COLUMNS
    )


def merge_grade_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge mark corrections from the request log into the valid grades, in request order.

    One invalid mark rejects the entire correction, and omitted marks keep their current values.
    Returns each grade's marks with its counts of ``applied`` and ``rejected`` corrections.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    merged = _merge_pending_updates(
        workspace,
        "grades",
        _with_valid_grades,
        _validate_corrections,
        _apply_corrections,
    )
    return merged.select("id", *_GRADE_COLUMNS, "applied", "rejected")


def merge_bonus_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge bonus updates from the request log into the awarded bonuses, in request order.

    Every accepted update adds the early-finish point again, even if it sets no value. Returns
    each bonus's value with its counts of ``applied`` and ``rejected`` updates.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    merged = _merge_pending_updates(
        workspace,
        "bonus_grades",
        _with_awarded_bonuses,
        _validate_bonus_updates,
        merge_bonuses,
    )
    return merged.selectExpr("id", "bonus_grade AS stored_bonus", "applied", "rejected")


def leaderboard_after_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the leaderboard with pending corrections applied and return the changed standings.

    The refresh is incremental: only corrected grades are re-aggregated, and their deltas are added
    to the group totals. Use ``merge_grade_corrections`` to update the grades themselves.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    db = workspace.db
    grades = valid_grades(workspace.db)
    pending = parse_updates(
        workspace.pending("update", ["grades"], _get_journal_names("grades")), "grades"
    )
    if (
        to_replay := _find_updates_to_replay(workspace.store, "grades", pending)
    ) is not None:
        pending = pending.unionByName(_journal_to_requests(to_replay, "grades"))

    def compute_totals() -> DataFrame:
        return materialize(group_totals(db, grades))

    def compute_deltas() -> DataFrame:
        applied = materialize(validate_update_values(pending, TABLES["grades"])).where(
            ACCEPTED
        )
        old_grades = materialize(
            grades.join(applied.select("id").distinct(), "id", "left_semi")
        )
        retractions = group_totals(db, old_grades).selectExpr(
            "group_id", "-grades AS grades", "-finals AS finals", "-cents AS cents"
        )
        return materialize(
            union_all(
                [retractions, group_totals(db, _apply_corrections(old_grades, applied))]
            )
        )

    totals, deltas = run_in_parallel(spark, [compute_totals, compute_deltas])
    refreshed = rank_groups(roll_up_totals(union_all([totals, deltas]), "group_id"))
    workspace.store.commit(replace={"corrected_leaderboard": refreshed})
    old_standings = _select_standings(rank_groups(totals), "old")
    comparison = old_standings.join(
        _select_standings(workspace.store["corrected_leaderboard"], "new"), "group_id"
    )
    return comparison.where("NOT (old_average <=> new_average AND old_rank = new_rank)")


def _select_standings(leaderboard: DataFrame, prefix: str) -> DataFrame:
    return leaderboard.selectExpr(
        "group_id", f"average_grade AS {prefix}_average", f"rank AS {prefix}_rank"
    )


def _get_journal_names(name: str) -> tuple[str, str]:
    return f"{name}_updates", f"{name}_updates_quarantine"


def _merge_pending_updates(
    workspace: Workspace,
    name: str,
    prepare_db: Callable[[Database], Database],
    validate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply a table's pending updates and return its rows with applied and rejected counts.

    The table and its journals are committed together, so no update is applied twice. If an update
    arrives out of order, its row is rolled back and the later updates are replayed after it.
    """
    store = workspace.store
    journals = _get_journal_names(name)
    pending = workspace.pending("update", [name], journals)
    if not workspace.is_done(pending, journals[0]):
        with scratch_scope(workspace.spark):
            db, updates, pruned_journals = (
                prepare_db(workspace.db),
                parse_updates(pending, name),
                {},
            )
            if (to_replay := _find_updates_to_replay(store, name, updates)) is not None:
                db = db.edited(**{name: _build_rollback_edit(to_replay)})
                updates = updates.unionByName(_journal_to_requests(to_replay, name))
                pruned_journals = {
                    j: skew_join(store[j], to_replay, "request_id", "anti")
                    for j in journals
                }
            before_images = db[name].select(
                "id", F.struct("id", *_STATEFUL_COLUMNS[name]).alias("before")
            )
            validated = validate(
                reject(skew_join(updates, before_images, "id", "left"), [_NOT_FOUND])
            )
            applied, rejected = store.write_split(journals[0], validated, ACCEPTED)
            changes = store.read(applied)
            db = db.edited(
                **{name: Edit(changes.select("id"), lambda df: merge(df, changes))}
            )
            db.commit_to(
                store,
                replace=pruned_journals,
                append=dict(zip(journals, (applied, rejected))),
            )
    updates_by_id = union_all(store[journal] for journal in journals).groupBy("id")
    counts = updates_by_id.agg(
        F.expr(f"count_if({ACCEPTED}) AS applied"),
        F.expr(f"count_if({REJECTED}) AS rejected"),
    )
    return store[name].join(counts, "id", "left").fillna(0, ["applied", "rejected"])


def _find_updates_to_replay(
    store: Store, name: str, updates: DataFrame
) -> DataFrame | None:
    """Return the journalled updates to revalidate with the pending ones, or None if there are none.

    For a row with a late-arriving update, these are the updates that follow it in request order.
    If the table has stateful columns, all of that row's updates are replayed.
    """
    if _get_journal_names(name)[0] not in store:
        return None
    journal = union_all(store[journal] for journal in _get_journal_names(name))
    earliest_pending = updates.groupBy("id").agg(F.expr("min(request_id) AS late"))
    latest_processed = journal.groupBy("id").agg(F.expr("max(request_id) AS latest"))
    affected = skew_join(
        journal,
        earliest_pending.join(latest_processed, "id").where("late < latest"),
        "id",
    )
    to_replay = materialize(
        affected if _STATEFUL_COLUMNS[name] else affected.where("request_id > late")
    )
    return None if to_replay.isEmpty() else to_replay


def _journal_to_requests(journal_entries: DataFrame, name: str) -> DataFrame:
    header_columns = (
        "request_id",
        "statement_id",
        "issued_at",
        f"id AS {TARGET_ID_COLUMNS[name]}",
    )
    return parse_updates(
        journal_entries.selectExpr(*header_columns, "typed_in.*"), name
    )


def _build_rollback_edit(journal_entries: DataFrame) -> Edit:
    """Build an edit restoring each row to the ``before`` image of its earliest journal entry."""
    before_images = journal_entries.groupBy("id").agg(
        F.expr("min_by(before, request_id) AS before")
    )
    return build_overwrite_edit(before_images.select("before.*"))


def _validate_corrections(corrections: DataFrame) -> DataFrame:
    return validate_update_values(corrections, TABLES["grades"])


def _apply_corrections(grades: DataFrame, applied: DataFrame) -> DataFrame:
    return with_final_grade(merge_latest(grades, applied, UPDATABLE["grades"]))


def _with_valid_grades(db: Database) -> Database:
    """Drop invalid grades and compute final grades for the rest, as the load job does."""
    if db.validated:
        return db
    final_grade_matches = F.col("final_grade").eqNullSafe(weighted_grade())
    affected_ids = db.table(
        "grades", F.expr(f"({VALID_MARKS}) IS NOT TRUE") | ~final_grade_matches
    ).select("id")
    return db.edited(
        grades=Edit(affected_ids, lambda df: with_final_grade(df.where(VALID_MARKS)))
    )


def _with_awarded_bonuses(db: Database) -> Database:
    """Apply the early-finish rule to unprocessed bonus claims, as the load job does."""
    if db.validated:
        return db

    def award_bonuses(df: DataFrame) -> DataFrame:
        return materialize(
            awarded_bonuses(db.with_tables(bonus_grades=df)).select(df.columns)
        )

    unprocessed_ids = db.table("bonus_grades", "claimed_bonus IS NULL").select("id")
    return db.edited(bonus_grades=Edit(unprocessed_ids, award_bonuses))


def _validate_bonus_updates(updates: DataFrame) -> DataFrame:
    return validate_bonus_updates(
        materialize(updates.selectExpr("*", "before.bonus_grade AS initial"))
    )
