"""Forecast accuracy metrics computed from the ``completed`` and ``error`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from termwise.functions.numbers import percent
from termwise.functions.statistics import has_multiple_values


def is_within_one_credit() -> Column:
    """Return whether the absolute forecast error is less than one credit."""
    return F.abs("error") < 1


def accuracy_metrics(*names: str) -> list[Column]:
    """Return aggregates for the named metrics, where ``error`` is actual minus forecast credits.

    ``r2`` is null if the actual credits are constant. ``mape`` skips rows with 0 completed credits.
    ``within_1_pct`` covers absolute errors below 1 and ``within_half_pct`` those of at most 0.5.
    """
    error, actual = col("error"), col("completed")
    n_rows, mse = count(error), avg(error * error)
    metrics = {
        "n_rows": n_rows,
        "mean_error": avg(error),
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r2": when(has_multiple_values(actual), 1 - try_divide(mse, var_pop(actual))),
        "mape": 100 * avg(F.abs(try_divide(error, actual))),
        "within_1_pct": percent(count_if(is_within_one_credit()), n_rows),
        "within_half_pct": percent(count_if(F.abs(error) <= 0.5), n_rows),
    }
    return [metrics[name].alias(name) for name in names]
