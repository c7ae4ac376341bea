"""Row-wise statistics and safe alternatives to Spark's built-in aggregates."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    covar_pop,
    greatest,
    least,
    lit,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

# Added to the slope's denominator so that a single value has slope 0.
SLOPE_EPSILON = 1e-6


def slope(values: Sequence[Column]) -> Column:
    """Return the least-squares slope of a short series, ordered oldest first.

    Nulls are dropped and the rest indexed 0, 1, 2, ... Returns 0 for fewer than two values.
    """
    counts = list(accumulate(value.isNotNull().cast("double") for value in values))
    n = counts[-1]
    midpoint = (n + 1) / 2
    numerator = _sum_non_null(
        [(count - midpoint) * value for count, value in zip(counts, values)]
    )
    return numerator / (n * (n * n - 1) / 12 + SLOPE_EPSILON)


def sample_stddev(values: Sequence[Column]) -> Column:
    """Return the sample standard deviation of the non-null values, or 0 for fewer than two."""
    n = sum(value.isNotNull().cast("double") for value in values)
    mean = _sum_non_null(values) / greatest(n, lit(1.0))
    sum_of_squares = _sum_non_null([F.pow(value - mean, 2) for value in values])
    return sqrt(sum_of_squares / greatest(n - 1, lit(1.0)))


def _sum_non_null(values: Sequence[Column]) -> Column:
    zero = lit(0.0)
    return sum(coalesce(value, zero) for value in values)


def has_multiple_values(value: Column) -> Column:
    """Return an aggregate that checks whether a column has at least two distinct values.

    Variance is unreliable here: merging partial aggregates can leave it slightly above 0.
    """
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation aggregated over rows where both values are non-null.

    Returns null if either column is constant over those rows, where Spark's ``corr`` would fail.
    """
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    coefficient = try_divide(
        covar_pop(x, y), stddev_pop(paired_x) * stddev_pop(paired_y)
    )
    clamped = signum(coefficient) * least(F.abs(coefficient), lit(1.0))
    return when(has_multiple_values(paired_x) & has_multiple_values(paired_y), clamped)


def count_distinct_students() -> Column:
    """Return an aggregate for the exact distinct count of non-null ``student_id`` values.

    Casting to binary forces a separate shuffle with partial aggregation. Without the cast, the
    count would reuse the partitioning of an upstream join on ``student_id``, and Spark skips
    skew join optimization when a join's partitioning is reused.
    """
    return count_distinct(col("student_id").cast("binary"))
