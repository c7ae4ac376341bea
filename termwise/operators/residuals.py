"""Residual analysis for DataFrames with ``error`` and ``abs_error`` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    first,
    lit,
    percentile_approx,
    stddev_pop,
)

from termwise.functions.accuracy import accuracy_metrics
from termwise.functions.bands import category_text
from termwise.operators.distributions import histograms, fixed_width_bin
from termwise.operators.quantiles import (
    QUARTILES,
    RANK_ACCURACY,
    box_summary,
    bracketed_quantiles,
    brackets,
)
from termwise.operators.sequences import rank_rows
from termwise.operators.shapes import (
    coalesce_for_sketches,
    materialize_summary,
    melt,
    alias_columns,
    create_local_table,
    union_tables,
)
from termwise.workspace import materialize

ERROR_PERCENTILES = (10, 25, 50, 75, 90, 95, 99)
ERROR_BINS = 50
# Probabilities whose approximate quantiles always bound the median (10x the sketch's rank error).
_MEDIAN_BRACKET = (0.5 - 10 / RANK_ACCURACY, 0.5 + 10 / RANK_ACCURACY)


def residual_profile(errors: DataFrame) -> DataFrame:
    """Return one row with bias, standard deviation, MAE and exact absolute error percentiles."""
    probabilities = {f"p{pct}": pct / 100 for pct in ERROR_PERCENTILES}
    materialized_df = materialize(errors.select("error"))
    abs_errors_df = materialized_df.withColumns(
        {"series": lit("abs_error"), "value": F.abs("error")}
    )
    moments = {
        "mean_error": avg("error"),
        "std_error": stddev_pop("error"),
        "mean_abs_error": avg("value"),
    }
    return _describe(abs_errors_df, moments, probabilities)


def error_summary(errors: DataFrame) -> DataFrame:
    """Return one row of accuracy metrics and signed error statistics. The input is read twice."""
    metric_names = ("rmse", "mae", "r2", "mean_error")
    spread_funcs = {"std_error": stddev_pop, "min_error": F.min, "max_error": F.max}
    aggregates = dict(zip(metric_names, accuracy_metrics(*metric_names))) | {
        name: f("error") for name, f in spread_funcs.items()
    }
    signed_errors_df = errors.withColumns(
        {"series": lit("error"), "value": col("error")}
    )
    return _describe(signed_errors_df, aggregates, {"median_error": 0.5})


def _describe(
    values_df: DataFrame,
    aggregates: Mapping[str, Column],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Summarize a single series as one row of ``n_rows``, ``aggregates`` and exact quantiles."""
    agg_exprs = [
        first("series").alias("series"),
        *_sketch_aggregates(probabilities),
        *alias_columns(aggregates),
    ]
    sketch_df = materialize_summary(coalesce_for_sketches(values_df).agg(*agg_exprs))
    quantiles = bracketed_quantiles(
        values_df, sketch_df, probabilities
    ).first() or dict.fromkeys(probabilities)
    stats = [
        *sketch_df.select("n_values", *aggregates).first(),
        *(quantiles[q] for q in probabilities),
    ]
    schema = ", ".join(
        ["n_rows bigint", *(f"{name} double" for name in (*aggregates, *probabilities))]
    )
    return create_local_table(values_df.sparkSession, [stats], schema)


def residual_histogram(errors: DataFrame, bins: int = ERROR_BINS) -> DataFrame:
    """Count errors in equal-width bins between the minimum and maximum error."""
    values_df = _errors_as_counts(errors, lit("error"))
    return histograms(values_df, {"error": bins}).drop("series", "density")


def error_boxes(errors: DataFrame, by: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts of the errors, grouped by ``by``."""
    values_df = _errors_as_counts(errors, category_text(col(by)))
    sketch_df = materialize(
        coalesce_for_sketches(values_df)
        .groupBy("series")
        .agg(*_sketch_aggregates(QUARTILES))
    )
    box_stats_df = box_summary(
        values_df, bracketed_quantiles(values_df, sketch_df, QUARTILES)
    )
    return box_stats_df.withColumnRenamed("series", by)


def _sketch_aggregates(probabilities: Mapping[str, float]) -> list[Column]:
    return [count("value").alias("n_values"), brackets(probabilities.values())]


def _errors_as_counts(errors: DataFrame, series: Column) -> DataFrame:
    """Convert errors to the value counts schema, with ``n`` set to 1.

    Errors are mostly unique, so aggregating them would shuffle nearly every row.
    """
    values_df = materialize(
        errors.select(series.alias("series"), col("error").alias("value"))
    )
    return values_df.withColumn("n", lit(1))


def forecast_grid(errors: DataFrame) -> DataFrame:
    """Build 2D histograms of forecasts against actual credits and errors, in one-credit bins."""
    binned_df = errors.withColumn("pred_bin", fixed_width_bin(col("pred_completed")))
    y_bins = {
        name: fixed_width_bin(col(name)) for name in ("completed", "error", "abs_error")
    }
    return (
        melt(binned_df, y_bins, "y_column", "y_bin", keep=["pred_bin"])
        .groupBy("y_column", "pred_bin", "y_bin")
        .agg(count("*").alias("n_rows"))
    )


def select_error_examples(errors: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows with the minimum, median and maximum absolute error.

    Each is labelled in ``case_name``. Ties are broken by ``key_cols`` in ascending order.
    """
    errors = materialize(errors)
    cases = {
        "best": errors.orderBy("abs_error", *key_cols).limit(1),
        "median": _median_error_row(errors, key_cols),
        "worst": errors.orderBy(desc("abs_error"), *key_cols).limit(1),
    }
    return union_tables(
        df.select(lit(name).alias("case_name"), "*") for name, df in cases.items()
    )


def _median_error_row(errors: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the exact median row by ``abs_error``, sorting only the rows a sketch brackets."""
    abs_error = col("abs_error")
    bracket = percentile_approx(abs_error, _MEDIAN_BRACKET, RANK_ACCURACY)
    n_rows, bounds = coalesce_for_sketches(errors).agg(count("*"), bracket).first()
    if n_rows == 0:
        return errors
    n_below = errors.filter(abs_error < bounds[0]).count()
    candidates_df = rank_rows(
        errors.filter(abs_error.between(*bounds)),
        [abs_error, *key_cols],
        "place",
        rank_type="long",
    )
    return candidates_df.filter(col("place") == n_rows // 2 + 1 - n_below).drop("place")
