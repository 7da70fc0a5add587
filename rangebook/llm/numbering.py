"""Global row numbering without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangebook.llm.frames import stage_to_disk

# Number of low bits ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33


def with_monotonic_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``label``, an id that increases with ``order_by`` but is not consecutive.

    The ids are stable across task retries as long as ``order_by`` has no ties.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("label", F.monotonically_increasing_id())


def with_row_index(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``place``, a consecutive zero-based row index sorted by ``order_by``.

    Ties are broken arbitrarily, but consistently across evaluations.
    """
    labelled = stage_to_disk(with_monotonic_id(df, *order_by)).withColumn(
        "part", F.shiftright("label", _ROW_BITS)
    )
    # One row per partition, so the unpartitioned window below is small.
    partition_counts = labelled.groupBy("part").count()
    preceding_rows = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = partition_counts.select(
        "part", (preceding_rows - F.shiftleft("part", _ROW_BITS)).alias("shift")
    )
    with_offsets = labelled.join(F.broadcast(offsets), "part")
    return with_offsets.withColumn("place", F.expr("label + shift")).drop(
        "part", "label", "shift"
    )
