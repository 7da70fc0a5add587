"""Row validation status. The ``reason`` column holds the first failed rule, or null if none."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.operators.relational import with_match_flag

ACCEPTED = "reason IS NULL"
REJECTED = "reason IS NOT NULL"
OUTCOME = "coalesce(reason, 'accepted') AS outcome"


def reject(df: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Apply ``(reason, SQL condition)`` rules in order. A null condition does not reject a row."""
    existing_reason = "reason" if "reason" in df.columns else "CAST(NULL AS string)"
    reasons = [
        existing_reason,
        *(f"if({condition}, '{reason}', NULL)" for reason, condition in rules),
    ]
    return df.withColumn("reason", F.expr(f"coalesce({', '.join(reasons)})"))


def reject_matching(df: DataFrame, keys_df: DataFrame, reason: str) -> DataFrame:
    """Reject rows that match a row in ``keys_df``, which must not contain duplicates."""
    return reject(with_match_flag(df, keys_df, "_listed"), [(reason, "_listed")]).drop(
        "_listed"
    )


def fail_statements(judged: DataFrame) -> DataFrame:
    """Make statements atomic: if any row of a statement is rejected, reject its other rows too."""
    failed_statements = judged.where(REJECTED).select("statement_id").distinct()
    return reject_matching(judged, failed_statements, "statement_failed")


def if_accepted(*columns: str) -> list[str]:
    """Return SQL expressions that keep the columns on accepted rows and null them on rejected rows."""
    return [f"if({ACCEPTED}, {name}, NULL) AS {name}" for name in columns]
