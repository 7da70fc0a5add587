"""Additive model: a global mean plus one effect per level of each factor.

The model is fitted by backfitting. Effects are stored as DataFrames because there is one per group
or scenario, and each update is a join and an aggregation over pre-aggregated observations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.operators.relational import skew_join
from rangebook.sources.scratch import materialize, new_scratch_path, scratch_scope

Factor = tuple[str, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``effects`` has each factor's columns, ``n``, ``total`` and ``effect``."""

    mean: float
    effects: dict[Factor, DataFrame]

    def with_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column. Null or unseen factor levels contribute zero."""
        df = df.withColumn(output_col, F.lit(self.mean))
        for factor, effects in self.effects.items():
            df = skew_join(df, effects.select(*factor, "effect"), factor, "left")
            df = df.withColumn(
                output_col, F.expr(f"{output_col} + coalesce(effect, 0)")
            ).drop("effect")
        return df


def fit_effects(
    df: DataFrame,
    target: Column,
    factors: Sequence[Factor],
    sweeps: int,
    shrinkage: float = 5,
    default: float = 0.0,
) -> AdditiveModel:
    """Fit a model of ``target`` in ``sweeps`` backfitting passes, starting from zero effects.

    Each effect is the sum of its partial residuals divided by the observation count plus
    ``shrinkage``, which shrinks rare levels towards zero. If the input is empty, the model
    predicts ``default``. Only the effect tables from the final pass are retained.
    """
    factor_cols = sorted({column for factor in factors for column in factor})
    total = F.sum(target).cast("double").alias("total")
    effects: dict[Factor, DataFrame] = {}
    final_paths = {
        (sweeps - 1, factor): new_scratch_path(df.sparkSession) for factor in factors
    }
    with scratch_scope(df.sparkSession):
        aggregated = materialize(
            df.groupBy(factor_cols).agg(F.expr("count(*) AS n"), total)
        )
        (mean,) = aggregated.agg(
            F.coalesce(F.expr("sum(total) / sum(n)"), F.lit(default))
        ).first()
        for sweep, factor in product(range(sweeps), factors):
            effects.pop(factor, None)
            predictions = AdditiveModel(mean, effects).with_prediction(
                aggregated, "expected"
            )
            fitted = predictions.groupBy(*factor).agg(
                F.expr("sum(n) AS n"),
                F.expr("sum(total) AS total"),
                F.expr(f"sum(total - n * expected) / (sum(n) + {shrinkage}) AS effect"),
            )
            effects[factor] = materialize(fitted, path=final_paths.get((sweep, factor)))
    return AdditiveModel(mean, effects)
