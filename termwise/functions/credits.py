"""Conversions between credits and completion rates, and forecast blending."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from termwise.functions.numbers import clamp, percent

# Added to denominators to avoid division by zero for terms with no credits.
RATE_EPSILON = 1e-9
FRACTION_EPSILON = 0.01


def credit_ratio(
    numerator: Column, denominator: Column, epsilon: float = RATE_EPSILON
) -> Column:
    """Return ``numerator / (denominator + epsilon)`` without clamping."""
    return numerator / (denominator + epsilon)


def completion_rate(completed: Column, registered: Column) -> Column:
    """Return the model target: the fraction of registered credits completed, clamped to [0, 1]."""
    return clamp_rate(credit_ratio(completed, registered))


def completion_pct(clamped: bool = False, min_registered: int | None = None) -> Column:
    """Return ``completed`` credits as a percentage of ``registered`` credits for each row.

    ``clamped`` limits the result to [0, 100]. ``min_registered`` sets a lower bound on the
    denominator, so that terms with no registered credits also get a percentage.
    """
    registered = col("registered")
    if min_registered is not None:
        registered = when(registered < min_registered, min_registered).otherwise(
            registered
        )
    pct = percent(col("completed"), registered)
    return clamp(pct, 0.0, 100.0) if clamped else pct


def pooled_completion_pct() -> Column:
    """Return an aggregate of total completed credits as a percentage of total registered."""
    return percent(F.sum("completed"), F.sum("registered"))


def clamp_rate(rate: Column) -> Column:
    """Clamp a rate to [0, 1]."""
    return clamp(rate, 0.0, 1.0)


def rate_to_credits(rate: Column, registered: Column) -> Column:
    """Convert a completion rate to credits after clamping it to [0, 1]."""
    return clamp_rate(rate) * registered


def clamp_output(output: Column, registered: Column) -> Column:
    """Floor a model's raw output at 0, then cap it at the registered credits."""
    return when(output.isNotNull(), least(greatest(output, lit(0.0)), registered))


def normalize_weights(weights: Sequence[float]) -> list[float]:
    """Scale blend weights so that they sum to 1."""
    if any(weight < 0 for weight in weights) or sum(weights) <= 0:
        raise ValueError(
            f"Blend weights must be at least 0 and not all 0, got {list(weights)}"
        )
    return [weight / sum(weights) for weight in weights]


def weighted_rate(rates: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the weighted mean of several models' predicted rates."""
    return sum(
        weight * rate
        for rate, weight in zip(rates, normalize_weights(weights), strict=True)
    )


def mean_blend(forecasts: Sequence[Column]) -> Column:
    """Return the unweighted mean of several forecasts."""
    return sum(forecasts) / len(forecasts)
