"""Unique constraint checks for log replay: a value is unavailable while a row holding it exists.

A *claim* is one of a row's unique key values, or the id pair of a link table row. Only claims
shared by multiple rows are kept. A running maximum of those rows' deletion turns then identifies
requests for a value that is still in use, which avoids a pairwise self-join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.model import TABLES, Table
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.scans import order_by_integer, with_preceding_aggregates
from rangebook.operators.sieve import find_duplicate_keys
from rangebook.operators.validation import check_values, unique_columns
from rangebook.operators.verdicts import ACCEPTED
from rangebook.sources.scratch import materialize


def unique_keys_by_reason(table: Table) -> dict[str, Sequence[str]]:
    """Map each rejection reason to the unique key columns that an insert must not duplicate."""
    primary_key = {} if table.key == ("id",) else {"repeated_key": table.key}
    return primary_key | {
        f"repeated_{columns[0]}": columns for columns in unique_columns(table)
    }


def find_conflicting_claims(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows that share a ``claim``, with the potential rejection reason in ``repeats``.

    ``tables`` contains both the rows to insert, with their ``request_id`` and ``turn``, and the
    existing rows, where those columns are null.
    """
    claims = union_all(
        check_values(df, TABLES[name])
        .where(ACCEPTED)
        .selectExpr(
            *("request_id", "turn", f"'{name}' AS table_name", "id AS row_id"),
            f"concat_ws(' ', '{name}', '{reason}', {', '.join(columns)}) AS claim",
            f"'{reason}' AS repeats",
        )
        for name, df in tables.items()
        for reason, columns in unique_keys_by_reason(TABLES[name]).items()
    )
    return skew_join(
        claims, find_duplicate_keys(claims, ["claim"]), "claim", "left_semi"
    )


def find_failed_claims(claims: DataFrame) -> DataFrame:
    """Return requests whose unique key is in use at their ``turn`` or duplicated in their statement.

    A row holds its claim from its turn until ``held_until``, or never if that is null.
    """
    per_turn = materialize(
        claims.groupBy("claim", "turn").agg(
            F.expr("count(*) AS claimants"), F.expr("max(held_until) AS held_until")
        )
    )
    order = order_by_integer("turn").cut_for_hot_keys(per_turn, ["claim"])
    with_free_at = with_preceding_aggregates(
        per_turn, ["claim"], order, maxima={"free_at": "held_until"}
    )
    conflicts = with_free_at.where("claimants > 1 OR free_at > turn").select(
        "claim", "turn"
    )
    failed = skew_join(
        claims.dropna(subset="request_id"), conflicts, conflicts.columns, "left_semi"
    )
    return failed.groupBy("request_id", "turn").agg(F.expr("max(repeats) AS repeats"))
