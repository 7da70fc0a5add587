"""Join and union helpers that tolerate data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.operators.skew import salt

# Keys whose fan-out exceeds this limit are salted into buckets of roughly this size.
FAN_OUT_LIMIT = 200


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys.

    Spark only splits a skewed join when both sides read directly from a shuffle. A side that was
    just grouped by the join key reuses its partitioning, so one task processes the whole hot key.
    Joining on derived copies of the keys forces a separate shuffle on each side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_exprs = [f"greatest({key}, {key}) AS _on_{key}" for key in keys]
    join_keys = [f"_on_{key}" for key in keys]
    value_cols = [f"`{name}`" for name in right.columns if name not in keys]
    joined = left.selectExpr("*", *key_exprs).join(
        right.selectExpr(*key_exprs, *value_cols), join_keys, how
    )
    return joined.drop(*join_keys)


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join each ``left`` row to its many matches in ``right``, such as a group's members.

    AQE sizes tasks by their input, so it does not detect keys with very large output. Those keys
    are salted here: ``right`` is split into buckets and each ``left`` row is replicated per bucket.
    """
    salt_counts = salts_per_key(right, keys)
    all_salts = F.expr("explode(sequence(0, _salts - 1))")
    replicated = (
        with_salt_count(left, salt_counts).withColumn("_salt", all_salts).drop("_salts")
    )
    salted = with_salt_count(right, salt_counts).withColumn(
        "_salt", salt(*right.columns, salts=F.col("_salts"))
    )
    # Use a sort-merge join: a broadcast join would keep all replicas of a row in the same task.
    return skew_join(replicated, salted.hint("merge"), [*keys, "_salt"]).drop(
        "_salt", "_salts"
    )


def salts_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the salt count, ``_salts``, for each key with more than ``FAN_OUT_LIMIT`` rows."""
    hot_keys = df.groupBy(*keys).count().where(F.col("count") > FAN_OUT_LIMIT)
    return hot_keys.select(
        *keys, F.ceil(F.col("count") / FAN_OUT_LIMIT).cast("int").alias("_salts")
    )


def with_salt_count(df: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Add each key's ``_salts`` from the output of ``salts_per_key``, defaulting to 1."""
    return skew_join(df, salt_counts, salt_counts.columns[:-1], "left").fillna(
        1, ["_salts"]
    )


def with_match_flag(df: DataFrame, lookup: DataFrame, flag: str) -> DataFrame:
    """Add a ``flag`` for rows matching ``lookup``, which must be distinct, on all its columns."""
    joined = skew_join(
        df, lookup.selectExpr("*", f"true AS {flag}"), lookup.columns, "left"
    )
    return joined.withColumn(flag, F.expr(f"{flag} IS NOT NULL"))


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames contain the same rows. Neither may contain duplicates."""
    return (
        left.unionByName(right)
        .groupBy(left.columns)
        .count()
        .where("count = 1")
        .isEmpty()
    )


def global_aggregates(df: DataFrame, **aggregates: Column) -> Column:
    """Return a struct of aggregates over ``df`` as a scalar subquery usable in any DataFrame."""
    aliased = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return df.agg(F.struct(*aliased)).scalar()


def top_rows_per_group(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the rows with the maximum ``value_col`` per ``key``, including ties."""
    max_per_key = df.groupBy(key).agg(F.max(value_col).alias(value_col))
    return skew_join(df, max_per_key, [key, value_col], "left_semi")


def relational_divide(dividend: DataFrame, key: str, divisor: DataFrame) -> DataFrame:
    """Return the ``key`` values paired with every item in ``divisor``, a column of unique items."""
    (item_col,) = divisor.columns
    matched = skew_join(
        dividend.select(key, item_col).distinct(), divisor, item_col, "left_semi"
    )
    required_count = divisor.agg(F.count("*")).scalar()
    return (
        matched.groupBy(key).count().where(F.col("count") == required_count).select(key)
    )
