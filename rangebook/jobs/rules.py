"""Jobs that each apply one business rule to a whole table. Foreign keys are not checked here."""

from pyspark.sql import DataFrame, SparkSession

from rangebook.database import Database
from rangebook.functions.periods import IS_VALID_PERIOD
from rangebook.model import TABLES
from rangebook.operators.admission import find_rejected_bookings
from rangebook.operators.grading import apply_bonus_rule, with_final_grade
from rangebook.operators.validation import check_values
from rangebook.operators.verdicts import ACCEPTED, OUTCOME, if_accepted, reject
from rangebook.sources.store import open_store


def final_grade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the component grades and compute the final grade: 60% exercise, 40% report.

    A null report grade is valid and yields a null final grade. Writes ``accepted_grades`` and
    ``rejected_grades``.
    """
    grades = with_final_grade(Database.of_export(spark, data_dir)["grades"])
    validated = check_values(
        grades, TABLES["grades"], only=("exercise_grade", "report_grade")
    )
    return _write_accepted_and_rejected(validated, "grades", output_dir).selectExpr(
        "id", "exercise_id", OUTCOME, *if_accepted("final_grade")
    )


def early_bonus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the early-finish point to each bonus claim, or reject the claim with a reason.

    Writes ``accepted_bonuses`` and ``rejected_bonuses``.
    """
    db = Database.of_export(spark, data_dir)
    adjusted_bonuses = apply_bonus_rule(db, db["bonus_grades"])
    validated = check_values(
        adjusted_bonuses, TABLES["bonus_grades"], only=("bonus_grade",)
    )
    return (
        _write_accepted_and_rejected(validated, "bonuses", output_dir)
        .selectExpr(
            "id", "student_id", "exercise_id", OUTCOME, *if_accepted("bonus_grade")
        )
        .withColumnRenamed("bonus_grade", "stored_bonus")
    )


def reservation_admit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add bookings to an empty calendar in id order, rejecting any that would double-book a lab.

    ``blocked_by`` is the lowest id among the accepted bookings that a rejected one overlaps. Writes
    ``accepted_bookings`` (the calendar) and ``rejected_bookings``.
    """
    bookings = Database.of_export(spark, data_dir)["lab_reservations"]
    with_conflicts = bookings.join(find_rejected_bookings(bookings, "id"), "id", "left")
    rules = [
        ("bad_period", f"({IS_VALID_PERIOD}) IS NOT TRUE"),
        ("overlap", "blocked_by IS NOT NULL"),
    ]
    validated = _write_accepted_and_rejected(
        reject(with_conflicts, rules), "bookings", output_dir
    )
    return validated.selectExpr("id", "lab_id", OUTCOME, "blocked_by")


def _write_accepted_and_rejected(
    validated: DataFrame, name: str, output_dir: str | None
) -> DataFrame:
    """Overwrite the accepted and rejected tables, then read back their union."""
    store = open_store(validated.sparkSession, output_dir)
    accepted, rejected = store.write_split(f"judged_{name}", validated, ACCEPTED)
    store.commit(replace={f"accepted_{name}": accepted, f"rejected_{name}": rejected})
    return store.read(accepted + rejected)
