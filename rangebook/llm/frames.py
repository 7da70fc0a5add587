"""DataFrame helpers shared by the operators.

Operators work on narrow intermediate DataFrames keyed by ``DOC_KEY_COLUMNS``. Results are joined
back to the input only at the end, which avoids name collisions with the caller's columns.
"""

import string
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.operators.relational import skew_join
from rangebook.session import unless_set
from rangebook.sources.scratch import new_scratch_path

DOC_KEY_COLUMNS = ["doc", "digest"]

# Broadcast threshold, compared against the measured size of the data.
BROADCAST_BYTES = 64 << 20

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def document_key() -> dict[str, Column]:
    """Return the key that identifies and sorts documents: id (nulls last), then text hash."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return dict(
        zip(DOC_KEY_COLUMNS, [doc_id, F.xxhash64(F.coalesce("text", F.lit("")))])
    )


def keyed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select the document key (``DOC_KEY_COLUMNS``) and the given columns."""
    return docs.select(
        *(value.alias(name) for name, value in (document_key() | columns).items())
    )


def join_results(
    rows: DataFrame,
    results: DataFrame,
    key: Mapping[str, Column] | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``results`` (at most one row per key) to ``rows``, replacing columns of the same name.

    ``key`` maps each join key column in ``results`` to an expression over ``rows`` and defaults to
    ``document_key()``. Adaptive query execution can still split skewed keys.
    """
    key = key or document_key()
    prefix = unique_column_name(rows.columns + results.columns)
    aliases = {name: f"{prefix}_{name}" for name in key}
    passthrough = columns_except(
        rows, (name for name in results.columns if name not in key)
    )
    left = rows.select(
        *passthrough, *(key[name].alias(alias) for name, alias in aliases.items())
    )
    joined = skew_join(
        left, results.withColumnsRenamed(aliases), list(aliases.values()), how
    )
    return joined.drop(*aliases.values())


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and expand it into columns, replacing any of the same name."""
    name = unique_column_name(rows.columns)
    df = rows.withColumn(name, struct_col)
    return df.select(*columns_except(rows, df.schema[name].dataType.names), f"{name}.*")


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [quoted_col(name) for name in rows.columns if name.lower() not in excluded]


def all_columns(rows: DataFrame) -> list[Column]:
    return columns_except(rows, [])


def quoted_col(name: str) -> Column:
    return F.col("`{}`".format(name.replace("`", "``")))


def unique_column_name(columns: list[str]) -> str:
    """Return a column name that is not a substring of any name in ``columns``."""
    name = "held"
    while any(name in column.lower() for column in columns):
        name += "x"
    return name


def transform_preserving_columns(
    docs: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func`` to filter rows or rewrite ``text``, returning only the columns of ``docs``.

    Other columns pass through unchanged, even if ``func`` adds a column of the same name.
    """
    placeholder = F.lit(0).alias(unique_column_name(docs.columns))
    passthrough = F.struct(placeholder, *columns_except(docs, ["doc_id", "text"]))
    transformed = func(docs.select("doc_id", "text", passthrough.alias("others")))
    return transformed.select("doc_id", "text", "others.*").select(all_columns(docs))


def pack_columns(names: Sequence[str]) -> Column:
    """Pack the named columns into a non-null ``row`` struct that is safe to write to disk."""
    fields = (quoted_col(name).alias(f"column{i}") for i, name in enumerate(names))
    return F.struct(F.lit(True).alias("present"), *fields).alias("row")


def unpack_columns(
    rows: DataFrame, names: Sequence[str], **results: Column
) -> DataFrame:
    """Reverse ``pack_columns`` and append ``results``, replacing columns of the same name."""
    passthrough = (
        (i, name) for i, name in enumerate(names) if name.lower() not in results
    )
    return rows.select(
        *(F.col(f"row.column{i}").alias(name) for i, name in passthrough),
        *(value.alias(name) for name, value in results.items()),
    )


def stage_to_disk(
    rows: DataFrame, path: str | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` as Parquet to shared scratch space or a new ``path``, and read them back.

    Upstream shuffle files are cleaned up immediately unless the session config overrides this.
    Spark would otherwise keep them until garbage collection, so disk usage would grow at each step.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    with unless_set(spark, {_CLEANUP_SETTING: "true"}):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, size_in_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``rows`` fits in ``BROADCAST_BYTES``, otherwise a sort-merge join."""
    return F.broadcast(rows) if size_in_bytes <= BROADCAST_BYTES else rows.hint("merge")
