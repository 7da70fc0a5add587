"""Scenario recommendations for student groups.

Groups with the same instructor follow similar paths, so a scenario is scored by the number of such
peers that have attempted it. A prior smooths the score when there are few peers. It is based on
the scenario's overall popularity and on whether the group's instructor authored it. The plan
avoids pairwise joins of groups or of scenarios.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangebook.database import Database, Source, open_database
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.scans import Order, with_row_number
from rangebook.plans.learning.forecasts import TRAINING_END, starts_before
from rangebook.sources.scratch import materialize

# Weight of the prior, as an equivalent number of peers.
PRIOR_PEERS = 5
# Authorship term of the prior: rough probability that a group attempts its instructor's scenario.
OWN_COURSE_PROBABILITY = 0.6

_SCENARIO_KEY = "attack_scenario_id"
# There is one ranked list per instructor, plus one global list.
_LIST_KEY = ["is_for_all", "instructor_id"]
_GLOBAL_LIST_EXPRS = ("true AS is_for_all", "0L AS instructor_id")
_PEER_LIST_EXPRS = ("false AS is_for_all", "instructor_id")
_PAGE_SIZE = 32


def recommend_scenarios(
    spark: SparkSession,
    source: Source,
    training_end: date = TRAINING_END,
    count: int = 5,
) -> DataFrame:
    """Return the top ``count`` new scenarios per group with an exercise before ``training_end``.

    For a group that has attempted h scenarios, only the first h + ``count`` entries of the global
    and peer lists are candidates. This cutoff is exact and keeps the cost linear in history size.
    """
    db = open_database(spark, source)
    training_exercises = db.submitted("exercises").where(starts_before(training_end))
    history = training_exercises.select("group_id", _SCENARIO_KEY).distinct()
    history = skew_join(
        history, db.keyed("attack_scenarios", _SCENARIO_KEY), _SCENARIO_KEY
    )
    history = skew_join(
        history, db.keyed("student_groups", "group_id", "instructor_id"), "group_id"
    )
    history = materialize(history)

    depth = F.expr(f"count(*) + {count:d} AS depth")
    groups = history.groupBy("group_id", "instructor_id").agg(depth)
    page_expr = f"explode(sequence(0, (depth - 1) div {_PAGE_SIZE})) AS page"
    required_pages = union_all(
        groups.selectExpr("group_id", "depth", *exprs, page_expr)
        for exprs in (_GLOBAL_LIST_EXPRS, _PEER_LIST_EXPRS)
    )
    paged_lists = _ranked_lists(db, history).withColumn(
        "page", F.expr(f"(place - 1) div {_PAGE_SIZE}")
    )
    candidates = (
        skew_join(required_pages, paged_lists, [*_LIST_KEY, "page"])
        .where("place <= depth")
        .groupBy("group_id", _SCENARIO_KEY)
        .agg(F.expr("max(score) AS score"))
        .join(history, ["group_id", _SCENARIO_KEY], "left_anti")
    )
    rank_window = Window.partitionBy("group_id").orderBy(F.desc("score"), _SCENARIO_KEY)
    ranked = candidates.withColumn("position", F.row_number().over(rank_window))
    return ranked.where(F.col("position") <= count).select(
        "group_id", "position", _SCENARIO_KEY
    )


def _ranked_lists(db: Database, history: DataFrame) -> DataFrame:
    """Build the global and per-instructor scenario lists, with ``score`` and rank (``place``)."""
    groups_per_scenario = history.groupBy(_SCENARIO_KEY).count()
    n_groups = history.agg(F.count_distinct("group_id")).scalar()
    popularity = F.coalesce(F.try_divide("count", n_groups), F.lit(0)) * PRIOR_PEERS
    scenarios = db.keyed("attack_scenarios", _SCENARIO_KEY, "instructor_id")
    priors = scenarios.join(groups_per_scenario, _SCENARIO_KEY, "left").select(
        _SCENARIO_KEY, popularity.alias("prior")
    )
    authorship_votes = scenarios.withColumn(
        "votes", F.lit(PRIOR_PEERS * OWN_COURSE_PROBABILITY)
    )
    votes = (
        union_all([history.withColumn("votes", F.lit(1.0)), authorship_votes])
        .where("instructor_id IS NOT NULL")
        .groupBy("instructor_id", _SCENARIO_KEY)
        .agg(F.expr("sum(votes) AS votes"))
    )
    lists = union_all(
        [
            priors.selectExpr(*_GLOBAL_LIST_EXPRS, _SCENARIO_KEY, "prior AS score"),
            skew_join(votes, priors, _SCENARIO_KEY).selectExpr(
                *_PEER_LIST_EXPRS, _SCENARIO_KEY, "votes + prior AS score"
            ),
        ]
    )
    lists = materialize(lists)
    negated_score = F.negative("score")
    order = Order(
        [negated_score, _SCENARIO_KEY], [negated_score, F.shiftright(_SCENARIO_KEY, 16)]
    )
    return with_row_number(
        lists, _LIST_KEY, order.cut_for_hot_keys(lists, _LIST_KEY), "place"
    )
