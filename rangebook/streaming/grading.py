"""Streaming jobs for grades and bonus claims, with the same validation rules as the batch jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.functions.marks import TOTAL_TYPE
from rangebook.model import TABLES, Table
from rangebook.operators.grading import VALID_MARKS, apply_bonus_rule, with_final_grade
from rangebook.operators.validation import (
    check_foreign_keys,
    check_values,
    validate_rows,
)
from rangebook.operators.verdicts import ACCEPTED, OUTCOME, REJECTED
from rangebook.plans.results.leaderboards import group_totals, rank_groups
from rangebook.sources.requests import filter_requests, parse_inserts
from rangebook.sources.store import open_store
from rangebook.streaming.sink import (
    DEFAULT_TRIGGER,
    Batch,
    KeyedTable,
    TriggerConfig,
    deduplicate_stream,
    run_stream,
)

DAILY_INTAKE = KeyedTable("daily_grade_intake", ("issue_day", "outcome"))
GROUP_TOTALS = KeyedTable("group_totals", ("group_id",))
LEADERBOARD_TABLE = "group_leaderboard"
BONUS_TOTALS = KeyedTable("bonus_totals", ("student_id",))


def stream_grade_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Validate grade inserts as they arrive, and count them by issue date and outcome.

    Each request is written exactly once, either to ``accepted_grades`` with its final grade or to
    ``rejected_grades``.
    """
    store = open_store(spark, output_dir)
    table = TABLES["grades"]
    requests = filter_requests(
        pace.read(store, data_dir, "write_requests"), "insert", "grades"
    )

    def process_batch(grades: DataFrame, batch: Batch) -> None:
        validated = validate_rows(
            _load_referenced_rows(grades, table, data_dir), grades, table
        )
        daily_totals = (
            _append_by_outcome(validated, "grades", batch)
            .groupBy(F.expr("CAST(issued_at AS date) AS issue_day"), F.expr(OUTCOME))
            .agg(
                F.expr("count(*) AS requests"),
                _sum_accepted("final_grade").alias("final_sum"),
            )
        )
        batch.accumulate(DAILY_INTAKE, daily_totals)

    grade_stream = parse_inserts(deduplicate_stream(requests, "request_id"), "grades")
    run_stream(store, grade_stream, process_batch, pace)
    return DAILY_INTAKE.read(store)


def stream_group_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each group's running totals as grades arrive, and rank the groups by them.

    A micro-batch updates only the totals of its own groups. A single grade can change every rank,
    however, so ``group_leaderboard`` is fully rewritten in the same commit.
    """
    store = open_store(spark, output_dir)
    grades = with_final_grade(pace.read(store, data_dir, "grades").where(VALID_MARKS))
    grade_stream = deduplicate_stream(
        grades.select("id", "exercise_id", "final_grade"), "id"
    )

    def process_batch(new_grades: DataFrame, batch: Batch) -> None:
        db = _load_referenced_rows(new_grades, TABLES["grades"], data_dir)
        batch.accumulate(GROUP_TOTALS, group_totals(db, new_grades))
        batch.replace(LEADERBOARD_TABLE, rank_groups(batch.read(GROUP_TOTALS)))

    run_stream(store, grade_stream.drop("id"), process_batch, pace)
    return store[LEADERBOARD_TABLE]


def stream_bonus_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Apply the early-finish rule to incoming claims, and maintain each student's running totals.

    Each claim is written exactly once, either to ``accepted_bonuses`` or to ``rejected_bonuses``
    with its rejection reason.
    """
    store = open_store(spark, output_dir)
    table = TABLES["bonus_grades"]

    def process_batch(claims: DataFrame, batch: Batch) -> None:
        db = _load_referenced_rows(claims, table, data_dir)
        validated = check_values(apply_bonus_rule(db, claims), table)
        totals = (
            _append_by_outcome(
                check_foreign_keys(db, validated, table, only=["student_id"]),
                "bonuses",
                batch,
            )
            .groupBy("student_id")
            .agg(
                F.expr(f"count_if({ACCEPTED}) AS accepted"),
                F.expr(f"count_if({REJECTED}) AS refused"),
                _sum_accepted("bonus_grade").alias("total_bonus"),
            )
        )
        students = db.keyed("students", "student_id")
        batch.accumulate(BONUS_TOTALS, totals.join(students, "student_id"))

    run_stream(
        store,
        deduplicate_stream(pace.read(store, data_dir, table.name), "id"),
        process_batch,
        pace,
    )
    return BONUS_TOTALS.read(store)


def _load_referenced_rows(rows: DataFrame, table: Table, data_dir: str) -> Database:
    """Load the export, filtering its large tables to the rows that a micro-batch references.

    If the batch is small enough to broadcast, Spark pushes the semi-join down to the scan, which
    avoids shuffling a whole table on every batch just to deduplicate it.
    """
    db = Database.of_export(rows.sparkSession, data_dir)
    referenced_ids = {
        field.parent: rows.selectExpr(f"{field.name} AS id").distinct()
        for field in table.foreign_keys
        if field.name in rows.columns and field.parent in db.with_copies
    }
    return db.with_tables(
        **{t: db[t].join(ids, "id", "left_semi") for t, ids in referenced_ids.items()}
    )


def _append_by_outcome(validated: DataFrame, name: str, batch: Batch) -> DataFrame:
    """Append the accepted and the rejected rows to their tables, and read both back."""
    accepted, rejected = batch.store.write_split(f"judged_{name}", validated, ACCEPTED)
    batch.append(f"accepted_{name}", accepted)
    batch.append(f"rejected_{name}", rejected)
    return batch.store.read(accepted + rejected)


def _sum_accepted(grade_column: str) -> Column:
    accepted_grade = f"CAST(if({ACCEPTED}, {grade_column}, NULL) AS {TOTAL_TYPE})"
    return F.expr(f"CAST(coalesce(sum({accepted_grade}), 0) AS {TOTAL_TYPE})")
