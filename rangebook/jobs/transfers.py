"""Transfer students between groups and report the effect on their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.functions.marks import rounded_mean, to_cents
from rangebook.jobs.workspace import Workspace
from rangebook.operators.relational import skew_join, with_match_flag
from rangebook.operators.verdicts import ACCEPTED, reject
from rangebook.operators.writes import build_overwrite_edit
from rangebook.plans.results.gradebook import CompactGradebook

TRANSFERS_TABLE = "transfers"
QUARANTINE_TABLE = "transfers_quarantine"


def transfer_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moves: DataFrame | str | None = None,
) -> DataFrame:
    """Transfer students to the group for whose exercises they submitted the most reports.

    A student is transferred only if that count exceeds the count for their current group; ties go
    to the lowest group id. To specify transfers explicitly, pass ``moves`` as a DataFrame or SQL
    query with ``student_id`` and ``new_group_id``. Transfers with an unknown student or group, or
    with conflicting target groups, go to ``transfers_quarantine``.

    A student's results, including past grades, are based on their current group. Returns the
    store's full transfer history, with each student's graded scenario count and average grade
    before and after the transfer.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    store, db = workspace.store, workspace.db
    if isinstance(moves, str):
        moves = spark.sql(moves)
    validated = _validate_transfers(
        db, _infer_transfers(db) if moves is None else moves
    )
    if QUARANTINE_TABLE in store:
        validated = validated.subtract(store[QUARANTINE_TABLE])
    accepted, rejected = store.write_split(TRANSFERS_TABLE, validated, ACCEPTED)
    if accepted.folders or rejected.folders or TRANSFERS_TABLE not in store:
        transfers = store.read(accepted).drop("reason")
        updates = transfers.selectExpr("student_id AS id", "new_group_id AS group_id")
        db.edited(students=build_overwrite_edit(updates)).commit_to(
            store,
            append={
                TRANSFERS_TABLE: _with_gradebook_results(db, transfers),
                QUARANTINE_TABLE: rejected,
            },
        )
    return store[TRANSFERS_TABLE]


def _infer_transfers(db: Database) -> DataFrame:
    reports = db["reports"].selectExpr("exercise_id", "submitted_by AS student_id")
    reports_with_group = skew_join(
        reports, db.keyed("exercises", "exercise_id", "group_id"), "exercise_id"
    )
    report_counts = reports_with_group.groupBy("student_id", "group_id").count()
    valid_group_counts = skew_join(
        report_counts, db.keyed("student_groups", "group_id"), "group_id", "left_semi"
    )
    return (
        skew_join(
            valid_group_counts,
            db.keyed("students", "student_id", "group_id AS own"),
            "student_id",
        )
        .groupBy("student_id")
        .agg(
            F.expr("min(struct(-count, group_id)).group_id AS new_group_id"),
            F.expr("max(count) > max(if(group_id = own, count, 0)) AS is_better"),
        )
        .where("is_better")
    )


def _validate_transfers(db: Database, moves: DataFrame) -> DataFrame:
    """Return one transfer per student with any rejection ``reason``, dropping no-op transfers."""
    requests = moves.selectExpr(
        "bigint(student_id) AS student_id", "bigint(new_group_id) AS group_id"
    )
    target_groups = requests.groupBy("student_id").agg(
        F.expr("min(group_id) AS new_group_id"),
        F.expr("min(group_id) < max(group_id) AS is_torn"),
    )
    students = db.keyed(
        "students", "student_id", "group_id AS old_group_id", "true AS is_student"
    )
    flagged_requests = with_match_flag(
        target_groups.join(students, "student_id", "left"),
        db.keyed("student_groups", "new_group_id"),
        "is_group",
    )
    rules = [
        ("not_found", "is_student IS NULL"),
        ("several_groups", "is_torn"),
        ("unknown_parent", "NOT is_group"),
    ]
    validated = reject(flagged_requests, rules).where(
        f"NOT ({ACCEPTED} AND old_group_id <=> new_group_id)"
    )
    return validated.select("student_id", "old_group_id", "new_group_id", "reason")


def _with_gradebook_results(db: Database, transfers: DataFrame) -> DataFrame:
    """Add each transferred student's scenario count and average grade in the old and new group.

    Results are aggregated once per group, then adjusted for each student's bonuses. This avoids a
    student-by-scenario join fan-out when many students transfer into a large group.
    """
    group_id_expr = "explode(array(old_group_id, new_group_id)) AS group_id"
    memberships = transfers.selectExpr("student_id AS id", group_id_expr)
    transferred_students = db["students"].drop("group_id").join(memberships, "id")
    gradebook = CompactGradebook(db.with_tables(students=transferred_students))
    total_cents = F.sum(to_cents("final_scenario_grade"))
    bonus_cents = F.sum(to_cents("(final_scenario_grade - group_result)"))
    group_totals = (
        gradebook.group_results().groupBy("group_id").agg(F.count("*"), total_cents)
    )
    student_bonuses = (
        gradebook.own_results().groupBy("student_id", "group_id").agg(bonus_cents)
    )
    result = transfers
    for prefix in ("old", "new"):
        group_col = f"{prefix}_group_id"
        scenarios_col = f"{prefix}_scenarios"
        with_totals = skew_join(
            result,
            group_totals.toDF(group_col, scenarios_col, "cents"),
            group_col,
            "left",
        )
        result = (
            with_totals.join(
                student_bonuses.toDF("student_id", group_col, "gain"),
                ["student_id", group_col],
                "left",
            )
            .withColumn(
                f"{prefix}_average",
                rounded_mean("cents + coalesce(gain, 0)", scenarios_col),
            )
            .fillna(0, [scenarios_col])
            .drop("cents", "gain")
        )
    return result.select(
        *transfers.columns,
        "old_scenarios",
        "new_scenarios",
        "old_average",
        "new_average",
    )
