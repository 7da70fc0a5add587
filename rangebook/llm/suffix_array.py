"""Build suffix arrays by distributed prefix doubling, using only DataFrame functions.

Suffixes are first ranked by their leading symbols. Combining a suffix's rank with the rank of the
suffix that follows its sorted prefix doubles the sorted prefix length (Manber and Myers, 1993).
Each pass performs two doublings, which halves the number of shuffles. Only distinct keys are
range-partitioned and sorted, so a frequent prefix does not skew a single task. Sequences with no
remaining ties are excluded from later passes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangebook.llm.frames import index_range, stage_to_disk
from rangebook.llm.numbering import with_monotonic_id, with_row_index
from rangebook.operators.relational import skew_join, union_all

# Factor by which the sorted prefix length grows in each pass.
_PREFIX_GROWTH_FACTOR = 4


def suffix_array(sequences: DataFrame, head: int = 16) -> DataFrame:
    """Compute the sort index ``place`` of each suffix ``(seq, pos)`` of the ``symbols`` arrays.

    Equal suffixes are ordered by ``seq``, which must be unique. The first pass compares ``head``
    symbols. Each output row also has that ``head``, the suffix ``length`` and its per-pass ``ranks``.
    """
    active = (
        sequences.select(
            "seq", "symbols", F.explode(index_range(F.size("symbols"))).alias("pos")
        )
        .withColumn("head", F.slice("symbols", F.col("pos") + 1, head))
        .selectExpr(
            "seq", "pos", "size(symbols) - pos AS length", "head", "head AS key"
        )
        .withColumn("ranks", F.array().cast("array<long>"))
    )
    seq_window = Window.partitionBy("seq")
    prefix_length = head
    finished = []
    while True:
        is_tied = (F.count("*") > 1) & (F.max("length") > prefix_length)
        # Spark sorts much faster with a leading numeric key than with an array key alone.
        active = active.withColumn("lead", F.col("key")[0])
        key_cols = ["lead", "key"]
        labels = with_monotonic_id(
            active.groupBy(key_cols).agg(is_tied.alias("tied")), *key_cols
        )
        offsets = range(
            prefix_length, _PREFIX_GROWTH_FACTOR * prefix_length, prefix_length
        )
        next_labels = (
            F.lead("label", offset, -1).over(seq_window.orderBy("pos"))
            for offset in offsets
        )
        ranked = stage_to_disk(
            skew_join(active, labels, key_cols).select(
                *("seq", "pos", "length", "head"),
                F.array_append("ranks", F.col("label")).alias("ranks"),
                F.array("label", *next_labels).alias("key"),
                F.max("tied").over(seq_window).alias("open"),
            )
        )
        finished.append(ranked.where("NOT open").drop("key", "open"))
        active = ranked.where("open").drop("open")
        prefix_length = prefix_length * _PREFIX_GROWTH_FACTOR
        if not active.count():
            return with_row_index(
                union_all(finished), F.col("ranks")[0], "ranks", "seq", "pos"
            )


def lcp_array(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute the longest common prefix (LCP) length of adjacent suffixes in sorted order.

    Returns the ``suffix``, the ``previous`` suffix and their ``lcp`` for every ``place`` except the
    first. Most adjacent suffixes differ within ``head``. For the rest, the LCP is at least the
    prefix length of the last pass that ranked them equal, and less than that of the next pass.
    """
    suffix_struct = F.struct("seq", "pos", "length", "head", "ranks")
    previous = suffixes.select(
        (F.col("place") + 1).alias("place"), suffix_struct.alias("b")
    )
    a = F.col("a")
    b = F.col("b")
    passes = F.col("passes")
    min_length = F.least(a["length"], b["length"])
    lower_bound = F.least(
        F.size(a["head"]) * F.pow(F.lit(_PREFIX_GROWTH_FACTOR), passes - 1), min_length
    ).cast("int")
    pairs = stage_to_disk(
        suffixes.select("place", suffix_struct.alias("a"))
        .join(previous, "place")
        .withColumn("passes", _common_prefix_length(a.ranks, b.ranks))
        .withColumn(
            "lcp",
            F.when(passes > 0, lower_bound).otherwise(
                _common_prefix_length(a["head"], b["head"])
            ),
        )
        .select(
            "place",
            F.struct("a.seq", "a.pos").alias("suffix"),
            F.struct("b.seq", "b.pos").alias("previous"),
            "lcp",
            ((passes > 0) & (F.col("lcp") < min_length)).alias("open"),
        )
    )
    extended = stage_to_disk(_extend_lcp(pairs.where("open"), sequences))
    return pairs.where("NOT open").drop("open").unionByName(extended)


def _extend_lcp(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """Extend each ``lcp`` from its lower bound to its exact value by comparing further symbols.

    Pairs with the same sequence alignment and overlapping known prefixes end at the same mismatch.
    Only the last such pair is scanned, which avoids rescanning a long repeat for every suffix.
    """
    repeats = pairs.groupBy(
        F.expr("suffix.seq AS a"),
        F.expr("previous.seq AS b"),
        F.expr("previous.pos - suffix.pos AS shift"),
        F.expr("suffix.pos div lcp AS block"),
        "lcp",
    ).agg(
        F.expr("max(suffix.pos + lcp) AS reached"),
        F.collect_list(F.struct("place", "suffix", "previous")).alias("pairs"),
    )
    for side, start in (("a", "reached"), ("b", "reached + shift")):
        next_symbols = F.expr(
            f"slice(symbols, {start} + 1, {_PREFIX_GROWTH_FACTOR - 1} * lcp)"
        )
        joined = skew_join(
            repeats, sequences.selectExpr(f"seq AS {side}", "symbols"), side
        )
        repeats = joined.withColumn(side, next_symbols).drop("symbols")
    mismatch = F.col("reached") + _common_prefix_length(F.col("a"), F.col("b"))
    return (
        repeats.withColumn("mismatch", mismatch)
        .select("mismatch", F.inline("pairs"))
        .selectExpr("place", "suffix", "previous", "mismatch - suffix.pos AS lcp")
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")
