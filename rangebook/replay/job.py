"""Replay the request log in batches (steps), committing the tables after each one."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.functions.text import is_one_of
from rangebook.jobs.load import load_export
from rangebook.operators.deletes import apply_delete_effects
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.scans import (
    order_by_integer,
    with_row_number,
    with_preceding_aggregates,
)
from rangebook.operators.sieve import deduplicate
from rangebook.operators.verdicts import ACCEPTED, REJECTED, reject
from rangebook.replay.bookings import replay_bookings
from rangebook.replay.lifetimes import RequestKinds, Lifetimes, resolve_lifetimes
from rangebook.replay.values import IS_ERROR, replay_table, mark_failed_statements
from rangebook.session import run_in_parallel, should_prefilter
from rangebook.sources.requests import (
    REPLAYABLE,
    build_target_id_expr,
    read_log_with_catalogue,
)
from rangebook.sources.scratch import materialize, scratch_scope
from rangebook.sources.store import Store, open_store

QUEUE_TABLE = "replay_queue"
VERDICTS_TABLE = "replay_verdicts"
_PLANNED = "replay steps planned"
_DONE = "replay steps done"

_IS_SUPPORTED = " OR ".join(
    f"(verb = '{verb}' AND {is_one_of('target_table', tables)})"
    for verb, tables in REPLAYABLE.items()
)


def replay_write_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_per_step: int = 1_000_000_000,
) -> DataFrame:
    """Load an export, then replay its request log in order, applying each statement atomically.

    A statement sees all changes made by earlier ones, including inserted rows. Every insert
    request consumes an id, as with a database sequence, so failed statements leave gaps. The rows
    of a statement apply in request order, and a delete is blocked only by grades that would remain
    after the whole statement. A statement that mixes verbs or tables fails.

    Inserts may target any table, including catalogue tables. A duplicate unique value or link is
    rejected, but can be reused once the existing row has been deleted.

    The tables are committed roughly every ``requests_per_step`` requests. A later run resumes from
    the last commit, then processes any new requests. The result has one row per statement:
    whether it was ``applied``, its ``rows_changed``, and the ``reason`` of its first invalid row.
    """
    store = open_store(spark, output_dir)
    load_export(store, data_dir)
    _enqueue(store, read_log_with_catalogue(spark, data_dir), requests_per_step)
    for step in range(store.marks.get(_DONE, 0), store.marks[_PLANNED]):
        with scratch_scope(spark):
            _run_step(store, step)
    is_root_cause = f"{IS_ERROR} AND reason <> 'statement_failed'"
    return (
        store[VERDICTS_TABLE]
        .groupBy("statement_id")
        .agg(
            F.expr("min_by(verb, request_id) AS verb"),
            F.expr("min_by(target_table, request_id) AS target_table"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({IS_ERROR}) = 0 AS applied"),
            F.expr(f"count_if({ACCEPTED}) AS rows_changed"),
            F.expr(f"min_by(reason, if({is_root_cause}, request_id, NULL)) AS reason"),
        )
    )


def _enqueue(store: Store, log: DataFrame, requests_per_step: int) -> None:
    """Append new requests to the queue with their final ``turn``, ``step`` and ``new_id``.

    The same commit advances the id sequences, so a write between two steps cannot reuse these ids.
    """
    db = Database.of_store(store)
    requests = _deduplicate_requests(log)
    if QUEUE_TABLE in store:
        requests = requests.join(store[QUEUE_TABLE], "request_id", "left_anti")
    requests = materialize(requests)
    if QUEUE_TABLE in store and requests.isEmpty():
        return
    first_step = store.marks.get(_PLANNED, 0)
    statements = with_preceding_aggregates(
        _validate_statements(requests), [], order_by_integer("turn"), {"ahead": "size"}
    )
    step_expr = f"{first_step} + ahead div {requests_per_step} AS step"
    # Plan on the header columns only, so the wide request rows are shuffled just once here.
    headers = requests.select("request_id", "statement_id", "verb", "target_table")
    headers_with_ids, sequence_marks = _with_new_ids(db, headers)
    plan = skew_join(
        headers_with_ids,
        statements.selectExpr("statement_id", "turn", step_expr, "reason"),
        "statement_id",
    )
    plan = plan.selectExpr("request_id AS _planned", "new_id", "turn", "step", "reason")
    planned_requests = requests.join(plan, F.expr("request_id <=> _planned")).drop(
        "_planned"
    )
    staged = store.write(QUEUE_TABLE, planned_requests)
    (last_step,) = (
        store.read(staged).selectExpr(f"coalesce(max(step), {first_step})").first()
    )
    store.commit(
        append={QUEUE_TABLE: staged}, marks=sequence_marks | {_PLANNED: last_step + 1}
    )


def _deduplicate_requests(log: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. For a large log, only duplicates are shuffled as full rows."""
    if should_prefilter(log.sparkSession, n_rows := log.count()):
        return deduplicate(log, ["request_id"], n_rows)
    return log.dropDuplicates(["request_id"])


def _validate_statements(requests: DataFrame) -> DataFrame:
    statements = requests.groupBy("statement_id").agg(
        F.expr("min(request_id) AS turn"),
        F.expr("count(*) AS size"),
        F.expr(f"every({_IS_SUPPORTED}) AS is_supported"),
        F.expr(
            "min(verb) < max(verb) OR min(target_table) < max(target_table) AS is_mixed"
        ),
    )
    rules = [("unsupported", "NOT is_supported"), ("mixed_statement", "is_mixed")]
    return materialize(reject(statements, rules))


def _with_new_ids(db: Database, requests: DataFrame) -> tuple[DataFrame, dict]:
    """Return the requests with a ``new_id`` per insert, and the marks that reserve those ids."""
    is_insert = f"verb = 'insert' AND {is_one_of('target_table', tuple(db.sequences))}"
    insert_counts = dict(
        requests.where(is_insert).groupBy("target_table").count().collect()
    )
    marks = run_in_parallel(
        db.spark, [partial(db.sequences[t].mark, n) for t, n in insert_counts.items()]
    )
    last_id = F.lit(None)
    for name in insert_counts:
        last_id = F.when(
            F.col("target_table") == name, db.sequences[name].last or 0
        ).otherwise(last_id)
    numbered = with_row_number(
        requests, ["target_table"], order_by_integer("request_id"), "new_id", is_insert
    )
    return numbered.withColumn("new_id", F.col("new_id") + last_id), dict(marks)


def _run_step(store: Store, step: int) -> None:
    db = Database.of_store(store)
    requests = store[QUEUE_TABLE].where(f"step = {step}")
    valid_requests = requests.where(ACCEPTED).drop("reason")
    kinds = {
        tuple(kind)
        for kind in valid_requests.select("verb", "target_table").distinct().collect()
    }
    lifetimes = resolve_lifetimes(db, valid_requests, kinds)
    db, verdicts = _apply_inserts_and_updates(db, lifetimes, kinds)

    is_missing = (
        f"{build_target_id_expr(REPLAYABLE['delete'])} IS NULL OR size(absent) > 0"
    )
    deletes = lifetimes.log.where("verb = 'delete'")
    deletes = mark_failed_statements(
        reject(deletes, [("not_found", is_missing), ("blocked", "blocked")])
    )
    reasons = union_all(
        df.select("request_id", "reason")
        for df in (*verdicts, deletes, requests.where(REJECTED))
    )
    headers = requests.select(
        "request_id", "statement_id", "verb", "target_table", "new_id"
    )
    apply_delete_effects(db, lifetimes.effects).commit_to(
        store,
        append={VERDICTS_TABLE: headers.join(reasons, "request_id")},
        marks={_DONE: step + 1},
    )


def _apply_inserts_and_updates(
    db: Database, lifetimes: Lifetimes, kinds: RequestKinds
) -> tuple[Database, list[DataFrame]]:
    """Apply inserts and updates to all tables, returning the new database and the verdicts."""
    target_tables = sorted({name for verb, name in kinds if verb != "delete"})
    tasks = {
        name: partial(replay_table, db, lifetimes.log, name, kinds)
        for name in target_tables
    }
    cascades_to_bookings = any(
        ("delete", name) in kinds for name in ("laboratories", "instructors")
    )
    if "lab_reservations" in target_tables or cascades_to_bookings:
        tasks["lab_reservations"] = partial(replay_bookings, db, lifetimes)
    results = dict(zip(tasks, run_in_parallel(db.spark, tasks.values())))
    verdicts = []
    if "lab_reservations" in results:
        bookings, booking_verdicts = results.pop("lab_reservations")
        db, verdicts = db.with_tables(lab_reservations=bookings), [booking_verdicts]
    for name, result in results.items():
        db = db if result.inserted is None else db.extended(name, result.inserted)
        verdicts.append(result.verdicts)
    edits = {name: result.edit for name, result in results.items() if result.edit}
    return db.edited(**edits), verdicts
