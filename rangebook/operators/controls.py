"""Control totals for reconciling two copies of a table without a row-by-row comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.model import DATE, DURATION, ID, MARK, TEXT, TIMESTAMP, Field, Table
from rangebook.operators.relational import union_all

# Per-type SQL templates that convert a value to the integer summed in its control total.
_AMOUNT_TEMPLATES = {
    ID: "{}",
    TEXT: "length({})",
    DATE: "unix_date({})",
    TIMESTAMP: "({} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL 1 MICROSECOND",
    DURATION: "bigint({})",
    MARK: "{} * 100",
}


def compute_control_totals(df: DataFrame, table: Table) -> dict:
    """Return the row count and each column's null count, control total and checksum.

    Checksums hash each value with its row's key. All metrics take one scan and no shuffle.
    """
    key_sql = ", ".join(table.key)
    metrics_sql = ", ".join(
        f"""struct({_null_count_expr(field)} AS nulls, {_control_total_expr(field)} AS total,
                   {_exact_sum_expr(f"xxhash64({key_sql}, {field.name})")} AS checksum) AS {field.name}"""
        for field in table.published
    )
    n_rows, metrics = df.selectExpr("count(*)", f"struct({metrics_sql})").first()
    metrics_by_column = {
        column: {name: int(value) for name, value in column_metrics.items()}
        for column, column_metrics in metrics.asDict(recursive=True).items()
    }
    return {"rows": n_rows, "columns": metrics_by_column}


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return ``row_count``, ``null_count``, ``distinct_count`` and ``control_total`` per column.

    Each distinct value is shuffled as one narrow row holding its column, amount and count. Long
    text is compared by SHA-256 hash to avoid shuffling the full value.
    """
    fields = table.published
    stack_args = ", ".join(
        f"{index}, bigint({_amount_expr(field)}), {_discriminator_expr(field)}"
        for index, field in enumerate(fields)
    )
    unpivoted = df.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (place, amount, spelling)"
    )
    column_indexes = df.sparkSession.range(len(fields), numPartitions=1)
    zero_counts = column_indexes.selectExpr("int(id) AS place", "0L AS count")
    metrics = {
        "row_count": "sum(count)",
        "null_count": "sum(if(amount IS NULL, count, 0))",
        "distinct_count": "count(amount)",
        "control_total": _exact_sum_expr("CAST(amount AS decimal(19,0)) * count"),
    }
    column_names = ", ".join(f"'{field.name}'" for field in fields)
    return (
        union_all([unpivoted.groupBy(unpivoted.columns).count(), zero_counts])
        .groupBy("place")
        .agg(*(F.expr(expr).alias(name) for name, expr in metrics.items()))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"array({column_names})[place] AS column_name",
            *metrics,
        )
    )


def _amount_expr(field: Field) -> str:
    return _AMOUNT_TEMPLATES[field.type].format(field.name)


def _discriminator_expr(field: Field) -> str:
    """Return a SQL expression that distinguishes column values with the same amount."""
    if field.is_long_text:
        return f"unhex(sha2({field.name}, 256))"
    return f"binary(string({field.name if field.type in (TEXT, DURATION) else 'NULL'}))"


def _null_count_expr(field: Field) -> str:
    return f"count(*) - count({field.name})"


def _control_total_expr(field: Field) -> str:
    return _exact_sum_expr(_amount_expr(field))


def _exact_sum_expr(expr: str) -> str:
    return f"coalesce(sum(CAST({expr} AS decimal(38,0))), 0)"
