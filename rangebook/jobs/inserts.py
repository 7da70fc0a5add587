"""Apply insert requests from the request log, one table at a time.

Accepted requests are assigned ids from the table's sequence, in request order, and appended.
The same commit records them in ``<table>_inserts`` and rejected requests, with their reason, in
``<table>_inserts_quarantine``. Later runs process only requests that appear in neither table.

For atomic statements, late-arriving rows cannot change the outcome of an already processed
statement. If it failed, they fail too. If it was stored, they are added to it when all are valid,
and are otherwise quarantined as ``after_statement`` and not counted as part of it.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.jobs.indexes import choose_append_layout
from rangebook.jobs.workspace import Workspace, run_in_dependency_order
from rangebook.model import TABLES
from rangebook.operators.admission import find_rejected_claims
from rangebook.operators.grading import add_early_bonus, early_exercises
from rangebook.operators.relational import fan_out_join, skew_join, union_all
from rangebook.operators.scans import Order, order_by_integer, with_new_ids
from rangebook.operators.validation import (
    validate_rows,
    reject_calendar_conflicts,
    with_defaults,
)
from rangebook.operators.verdicts import (
    ACCEPTED,
    OUTCOME,
    REJECTED,
    fail_statements,
    if_accepted,
    reject,
    reject_matching,
)
from rangebook.plans.results.gradebook import group_members
from rangebook.session import concurrently
from rangebook.sources.requests import INSERTABLE, parse_inserts
from rangebook.sources.scratch import materialize, scratch_scope

_IS_INVALID_ROW = "reason NOT IN ('statement_failed', 'overlap')"
_IN_STATEMENT = "reason IS DISTINCT FROM 'after_statement'"


def register_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert students, validating each request independently. Names may be duplicate or empty."""
    journal = _apply_insert_requests(Workspace(spark, data_dir, output_dir), "students")
    return _build_insert_results(
        journal, "first_name", "last_name", "date_birth", "group_id"
    )


def submit_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert reports, validating each request independently. Status defaults to ``submitted``."""
    journal = _apply_insert_requests(Workspace(spark, data_dir, output_dir), "reports")
    with_content_length = journal.withColumn(
        "content_chars", F.length("content").cast("bigint")
    )
    return _build_insert_results(
        with_content_length, "status", "submitted_at", "content_chars"
    )


def record_grades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert grades with their final grade. Omitted marks default to 0; explicit nulls are kept."""
    journal = _apply_insert_requests(Workspace(spark, data_dir, output_dir), "grades")
    return _build_insert_results(
        journal, "exercise_grade", "report_grade", "final_grade"
    )


def record_bonuses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert bonus claims, applying the early-finish rule. Existing bonuses are unchanged."""
    journal = _apply_insert_requests(
        Workspace(spark, data_dir, output_dir), "bonus_grades"
    )
    return _build_insert_results(journal, "bonus_grade").withColumnRenamed(
        "bonus_grade", "stored_bonus"
    )


def schedule_exercises(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert exercises atomically per statement: one invalid row rejects the whole statement."""
    journal = _apply_insert_requests(
        Workspace(spark, data_dir, output_dir), "exercises"
    )
    statements = journal.where(_IN_STATEMENT).groupBy("statement_id")
    return statements.agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({_IS_INVALID_ROW}) AS bad_rows"),
        F.expr(f"min(if({_IS_INVALID_ROW}, request_id, NULL)) AS first_bad_request"),
        F.expr(f"every({ACCEPTED}) AS stored"),
        F.expr("min(id) AS first_new_id"),
    )


def book_laboratories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert lab reservations atomically per statement, ordered by each statement's first request.

    A statement is ``stored`` unless it has a ``bad_row``, or an ``overlap`` with existing
    reservations, itself or an earlier stored statement. Failed statements do not block others.
    """
    journal = _apply_insert_requests(
        Workspace(spark, data_dir, output_dir), "lab_reservations"
    )
    outcome = f"""CASE WHEN any({_IS_INVALID_ROW}) THEN 'bad_row'
                       WHEN every({ACCEPTED}) THEN 'stored'
                       ELSE 'overlap' END AS outcome"""
    statements = journal.where(_IN_STATEMENT).groupBy("statement_id")
    return statements.agg(F.expr("count(*) AS row_count"), F.expr(outcome))


def append_inserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all six insert jobs in dependency order, so that new rows can reference other new rows.

    The result counts the ``requests`` of each table by outcome, with the range of their new ids.
    """
    work = Workspace(spark, data_dir, output_dir)
    journals = run_in_dependency_order(
        spark, INSERTABLE, partial(_apply_insert_requests, work)
    )
    outcomes = union_all(
        journal.selectExpr(f"'{name}' AS table_name", OUTCOME, "id")
        for name, journal in journals.items()
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        F.expr("count(*) AS requests"),
        F.expr("min(id) AS first_new_id"),
        F.expr("max(id) AS last_new_id"),
    )


def _validate_statements(db: Database, judged: DataFrame) -> DataFrame:
    judged = materialize(
        reject_calendar_conflicts(judged, db.submitted("lab_reservations"))
    )
    statement_order = judged.groupBy("statement_id").agg(
        F.expr("min(request_id) AS turn")
    )
    prioritized = skew_join(fail_statements(judged), statement_order, "statement_id")
    rejected = find_rejected_claims(prioritized.where(ACCEPTED), "turn")
    return materialize(reject_matching(prioritized, rejected, "overlap").drop("turn"))


def _resolve_by_statement(
    judged: DataFrame,
    journals: list[DataFrame],
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``resolve`` to whole statements, checking late rows against outcomes in ``journals``."""
    if not journals:
        return resolve(judged)
    prior_outcomes = (
        union_all(journals)
        .groupBy("statement_id")
        .agg(F.expr(f"any({ACCEPTED}) AS was_stored"))
    )
    with_prior_outcome = skew_join(judged, prior_outcomes, "statement_id", "left")
    resolved = resolve(
        reject(with_prior_outcome, [("statement_failed", "NOT was_stored")])
    )
    reason = F.expr(f"if(was_stored AND {REJECTED}, 'after_statement', reason)")
    return resolved.withColumn("reason", reason).drop("was_stored")


def _apply_insert_requests(work: Workspace, name: str) -> DataFrame:
    """Apply a table's pending inserts and return the outcomes of all its insert requests so far."""
    store = work.store
    db = work.db
    table = TABLES[name]
    journals = (f"{name}_inserts", f"{name}_inserts_quarantine")
    pending = work.pending("insert", [name], journals)
    if not work.is_done(pending, journals[0]):
        with scratch_scope(work.spark), concurrently(work.spark) as submit:
            stored_future = submit(work.stored_copy, name)
            validated = materialize(
                validate_rows(db, parse_inserts(pending, name), table)
            )
            existing_journals = [
                store[journal] for journal in journals if journal in store
            ]
            if name == "exercises":
                validated = _resolve_by_statement(
                    validated, existing_journals, fail_statements
                )
            elif name == "lab_reservations":
                validated = _resolve_by_statement(
                    validated, existing_journals, partial(_validate_statements, db)
                )
            with_ids = with_new_ids(
                validated, db.used_ids(name), order_by_integer("request_id"), ACCEPTED
            )
            layout = None
            if name in store:
                stored_layout = store.tables[name].layout
                valid_rows = with_ids.where(ACCEPTED)
                layout = choose_append_layout(
                    stored_layout, valid_rows, validated.count()
                )
            accepted, rejected = store.write_split(name, with_ids, ACCEPTED, layout)
        store.commit(
            replace={name: stored_future.result() + accepted.select(table.columns)},
            append=dict(zip(journals, (accepted, rejected))),
            marks=db.sequence_marks(name),
        )
    return union_all(store[journal] for journal in journals)


def _build_insert_results(journal: DataFrame, *stored_columns: str) -> DataFrame:
    return journal.selectExpr(
        "request_id", OUTCOME, "id AS new_id", *if_accepted(*stored_columns)
    )


def award_missing_bonuses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill unclaimed early-finish bonuses for members of groups that finished early.

    Awards are assigned ids by exercise, then student, appended to ``bonus_grades`` and recorded in
    ``bonus_awards``. Any bonus row for the student and exercise counts as a claim, so reruns do
    not create duplicate awards.
    """
    work = Workspace(spark, data_dir, output_dir)
    db = work.db
    store = work.store
    table = TABLES["bonus_grades"]
    key_columns = ["exercise_id", "student_id"]
    claims = db.submitted(table.name)
    eligible = fan_out_join(
        early_exercises(db), group_members(db), ["group_id"]
    ).select(key_columns)
    student_block = F.struct("exercise_id", F.shiftright("student_id", 16))
    order = Order(key_columns, [*order_by_integer("exercise_id").blocks, student_block])
    with scratch_scope(spark), concurrently(spark) as submit:
        stored_future = submit(work.stored_copy, table.name)
        missing = materialize(
            eligible.join(
                claims.select(key_columns).distinct(), key_columns, "left_anti"
            )
        )
        order = order.cut_for_hot_keys(missing, [])
        with_ids = with_new_ids(missing, db.used_ids(table.name), order)
        with_bonus = add_early_bonus(with_defaults(with_ids, table), "true")
        awards = store.write(table.name, with_bonus.select(table.columns))
    store.commit(
        replace={table.name: stored_future.result() + awards},
        append={"bonus_awards": awards},
        marks=db.sequence_marks(table.name),
    )
    return store["bonus_awards"].selectExpr(
        *key_columns, "id AS new_id", "bonus_grade AS stored_bonus"
    )
