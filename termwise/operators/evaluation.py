"""Evaluate forecasts against the credits that students actually completed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_pop

from termwise.columns import CREDITS, get_existing_columns, require_columns
from termwise.functions.accuracy import accuracy_metrics
from termwise.functions.bands import category_text
from termwise.functions.credits import (
    clamp_output,
    mean_blend,
    rate_to_credits,
    weighted_rate,
)
from termwise.functions.numbers import is_finite, percent
from termwise.functions.terms import INVALID_TERM
from termwise.operators.cleaning import join_admissions, repair_records, with_term_order
from termwise.operators.sequences import rank_rows
from termwise.operators.shapes import melt, create_local_table

WEIGHTED_BLEND = "weighted_blend"
MEAN_BLEND = "mean_blend"
SEGMENT_DIMENSIONS = ("admit_method", "major")
RANK_DECIMALS = 10
# Credit buckets for the forecast profile: lower bound inclusive, upper bound exclusive.
CREDIT_RANGES = {
    "under_5": (float("-inf"), 5),
    "5_to_10": (5, 10),
    "10_to_15": (10, 15),
    "from_15": (15, float("inf")),
}


def rate_name(model: str) -> str:
    """Return the column name for a model's predicted completion rate."""
    return f"rate_{model}"


def match_forecasts(
    forecasts: DataFrame,
    records: DataFrame,
    admissions: DataFrame,
    models: Sequence[str],
) -> DataFrame:
    """Join forecasts to all cleaned records with the same student and normalized term.

    Only forecasts with a finite rate for each of ``models`` are kept. Forecasts cover few terms,
    so they are joined to the records first to reduce the input to the admissions join.
    """
    rate_cols = [rate_name(model) for model in models]
    require_columns(
        forecasts.columns,
        ["forecast_id", "student_id", "term", *rate_cols],
        "forecasts",
    )
    valid_df = with_term_order(forecasts).filter(col("term_order") != INVALID_TERM)
    for rate_col in rate_cols:
        valid_df = valid_df.filter(is_finite(col(rate_col)))
    rates_df = valid_df.select("forecast_id", "student_id", "term_order", *rate_cols)
    matched_df = repair_records(records).join(rates_df, ["student_id", "term_order"])
    return join_admissions(matched_df, admissions)


def with_errors(df: DataFrame, forecast: Column) -> DataFrame:
    """Add ``pred_completed`` (in credits), ``error`` (actual minus forecast) and ``abs_error``."""
    error = col("completed") - col("pred_completed")
    scored_df = df.withColumn("pred_completed", forecast)
    return scored_df.withColumns({"error": error, "abs_error": F.abs(error)})


def model_errors(
    forecasts: DataFrame, records: DataFrame, admissions: DataFrame, model: str
) -> DataFrame:
    """Return the cleaned records that have a forecast from ``model``, with errors in credits."""
    matched_df = match_forecasts(forecasts, records, admissions, [model])
    return with_errors(
        matched_df, rate_to_credits(col(rate_name(model)), col("registered"))
    )


def blended_forecasts(weights: Mapping[str, float]) -> dict[str, Column]:
    """Build credit forecasts for each model in ``weights``, plus the weighted and mean blends.

    The weighted blend combines rates before they are clamped to 1; the mean blend averages credits.
    """
    registered = col("registered")
    rates = {model: col(rate_name(model)) for model in weights}
    base_forecasts = {
        model: rate_to_credits(rate, registered) for model, rate in rates.items()
    }
    bounded_rates = [clamp_output(rate, registered) for rate in rates.values()]
    return {
        **base_forecasts,
        WEIGHTED_BLEND: rate_to_credits(
            weighted_rate(bounded_rates, list(weights.values())), registered
        ),
        MEAN_BLEND: mean_blend(list(base_forecasts.values())),
    }


def errors_by_model(
    df: DataFrame, forecasts: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named forecasts to one row per input row and ``model``, and add their errors."""
    long_df = melt(df, forecasts, "model", "pred_completed", keep=["completed", *keep])
    return with_errors(long_df, col("pred_completed"))


def leaderboard(errors: DataFrame, singles: Sequence[str]) -> DataFrame:
    """Rank the models from :func:`errors_by_model` by RMSE on the driver, best first.

    ``kept`` flags the best base model in ``singles`` even if a blend wins, as only one will be run.
    """
    metrics = accuracy_metrics("n_rows", "rmse", "mae", "r2", "within_half_pct")
    scores = errors.groupBy("model").agg(*metrics).collect()
    scores.sort(key=lambda score: (score.rmse, score.model))
    selected_model = next(
        (score.model for score in scores if score.model in singles), None
    )
    return create_local_table(
        errors.sparkSession,
        [
            (*score, rank, score.model == selected_model)
            for rank, score in enumerate(scores, start=1)
        ],
        "model string, n_rows bigint, rmse double, mae double, r2 double, within_half_pct double, "
        "model_rank int, kept boolean",
    )


def segment_metrics(
    errors: DataFrame, dimensions: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Rank the segments of each dimension by ascending RMSE, breaking ties by name.

    Ranking uses rounded values because floating-point sums depend on summation order.
    ``extra_aggs`` are additional aggregates over the error and credit columns.
    """
    segments = {name: category_text(col(name)) for name in dimensions}
    metrics_df = (
        melt(
            errors,
            segments,
            "dimension",
            "segment",
            keep=["error", *get_existing_columns(errors, CREDITS)],
        )
        .groupBy("dimension", "segment")
        .agg(*accuracy_metrics("n_rows", "rmse"), *extra_aggs)
    )
    order_by = [F.round("rmse", RANK_DECIMALS), "segment"]
    return rank_rows(metrics_df, order_by, "segment_rank", within=["dimension"])


def reports_by_dimension(
    ranked_df: DataFrame, dimensions: Sequence[str]
) -> dict[str, DataFrame]:
    """Split ranked segments into one report per dimension, ordered by rank."""
    return {
        f"metrics_by_{name}": ranked_df.filter(col("dimension") == name).orderBy(
            "segment_rank"
        )
        for name in dimensions
    }


def forecast_profile(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute summary statistics of ``pred_completed`` and its distribution over credit buckets."""
    forecast = col("pred_completed")
    n_rows = count("*")
    bucket_counts = {
        name: count_if((forecast >= low) & (forecast < high))
        for name, (low, high) in CREDIT_RANGES.items()
    }
    return forecasts.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        avg(forecast).alias("mean_pred"),
        stddev_pop(forecast).alias("std_pred"),
        F.min(forecast).alias("min_pred"),
        F.max(forecast).alias("max_pred"),
        *(n.alias(f"n_{name}") for name, n in bucket_counts.items()),
        *(percent(n, n_rows).alias(f"pct_{name}") for name, n in bucket_counts.items()),
    )


def backtest_baselines(features_df: DataFrame) -> DataFrame:
    """Compute per-term error metrics for three heuristic baselines that use only history."""
    rates = {
        "history": 1 - col("accumulated_fail_ratio"),
        "last_term": col("prev_completion_rate"),
        "grade": col("prev_gpa") / 2,
    }
    forecasts = {
        name: rate_to_credits(rate, col("registered")) for name, rate in rates.items()
    }
    valid_df = features_df.filter(col("term_order") != INVALID_TERM)
    return (
        errors_by_model(valid_df, forecasts, keep=["term_order"])
        .groupBy("term_order", col("model").alias("baseline"))
        .agg(*accuracy_metrics("n_rows", "rmse", "mae", "mean_error"))
    )
