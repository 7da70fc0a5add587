"""Exact arithmetic on marks.

Totals are stored as integer cents (hundredths of a mark). Spark's decimal ``avg`` rounds to six
places first, so rounding its result again can be off by a cent, and its decimal ``sum`` of marks
overflows at 10^12.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rangebook.model import MARK, MARK_BOUNDS

# Weight of the exercise mark in the final grade, in percent. The report mark makes up the rest.
EXERCISE_WEIGHT = 60

TOTAL_TYPE = "decimal(18,2)"


def weighted_grade(exercise_weight: int | str = EXERCISE_WEIGHT) -> Column:
    """Compute the final grade from a row's two marks. The weight is a number or a column name."""
    weighted_sum = (
        f"{exercise_weight} * exercise_grade + (100 - {exercise_weight}) * report_grade"
    )
    return F.expr(f"CAST(({weighted_sum}) * 0.01 AS {MARK})")


def to_cents(mark: str) -> Column:
    return F.expr(f"CAST({mark} * 100 AS bigint)")


def from_cents(cents: str, data_type: str = MARK) -> Column:
    return F.expr(f"CAST(({cents}) * 0.01 AS {data_type})")


def rounded_mean(total_cents: str, count: str) -> Column:
    """Compute the mean mark, rounding half up only once; null if ``count`` is zero."""
    return from_cents(f"(2 * ({total_cents}) + ({count})) div nullif(2 * ({count}), 0)")


def mean_exceeds(
    total_cents: str, count: str, other_total_cents: str, other_count: str
) -> Column:
    """Check whether one exact mean exceeds another, cross-multiplying to avoid rounding."""
    return F.expr(
        f"CAST({total_cents} AS decimal(19,0)) * {other_count}"
        f" > CAST({other_total_cents} AS decimal(19,0)) * {count}"
    )


def clamp_to_mark(value: Column) -> Column:
    """Clamp a value to the valid mark range. Null becomes the minimum mark."""
    min_mark, max_mark = MARK_BOUNDS
    return F.least(F.greatest(value, F.lit(min_mark)), F.lit(max_mark)).cast(MARK)
