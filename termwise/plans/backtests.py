"""Jobs that backtest past forecasts and heuristic baselines against actual completed credits."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from termwise.columns import CREDITS, RECORD_KEY, get_existing_columns
from termwise.functions.accuracy import accuracy_metrics
from termwise.functions.numbers import parse_number
from termwise.models.settings import ENSEMBLE, MEMBER_A
from termwise.operators import evaluation, residuals
from termwise.operators.cleaning import join_admissions, repair_records
from termwise.operators.quantiles import approx_percentiles
from termwise.operators.shapes import materialize_summary, alias_columns
from termwise.plans.loading import DataFolder
from termwise.sources.exports import read_forecast_file
from termwise.sources.reports import OutputFolder
from termwise.workspace import materialize

logger = logging.getLogger(__name__)

MAIN_MODEL = MEMBER_A.name
BLEND_WEIGHTS = {member.name: member.weight for member in ENSEMBLE}

_PAIR_KEY = (*RECORD_KEY, "forecast_id")
_PAIR_COLUMNS = (*_PAIR_KEY, "student_id", "term_order", *CREDITS)


def forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Join a model's past forecasts to the records and export each error in credits."""
    selected_df = _load_model_errors(spark, data_dir, model).select(
        *_PAIR_COLUMNS, "pred_completed", "error", "abs_error"
    )
    errors = materialize(selected_df)
    OutputFolder(spark, output_dir).write_reports({"forecast_errors": errors})
    return errors


def forecast_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Compute and export all accuracy metrics for a model's past forecasts."""
    metric_cols = accuracy_metrics(
        "n_rows", "rmse", "mae", "r2", "mape", "within_1_pct", "within_half_pct"
    )
    metrics = materialize_summary(
        _load_model_errors(spark, data_dir, model).agg(*metric_cols)
    )
    OutputFolder(spark, output_dir).write_reports({"forecast_metrics": metrics})
    return metrics


def segment_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Rank admission methods and majors by forecast error, and export one report per dimension."""
    errors = _load_model_errors(spark, data_dir, model)
    dimensions = get_existing_columns(errors, evaluation.SEGMENT_DIMENSIONS)
    ranked_df = evaluation.segment_metrics(errors, dimensions)
    reports = evaluation.reports_by_dimension(ranked_df, dimensions)
    OutputFolder(spark, output_dir).write_reports(reports)
    return ranked_df


def group_error_box(
    spark: SparkSession, data_dir: str, model: str = MAIN_MODEL
) -> DataFrame:
    """Compute box plot statistics and outliers of forecast errors per admission method."""
    return residuals.error_boxes(
        _load_model_errors(spark, data_dir, model), "admit_method"
    )


def residual_profile(
    spark: SparkSession, data_dir: str, model: str = MAIN_MODEL
) -> DataFrame:
    """Compute the bias, spread and exact percentiles of a model's past errors."""
    return residuals.residual_profile(_load_model_errors(spark, data_dir, model))


def residual_histogram(
    spark: SparkSession, data_dir: str, model: str = MAIN_MODEL
) -> DataFrame:
    """Compute a histogram of a model's past errors with 50 equal-width bins."""
    return residuals.residual_histogram(_load_model_errors(spark, data_dir, model))


def forecast_actual_density(
    spark: SparkSession, data_dir: str, model: str = MAIN_MODEL
) -> DataFrame:
    """Compute 2D histograms of forecasts against actual credits and against errors."""
    return residuals.forecast_grid(_load_model_errors(spark, data_dir, model))


def forecast_profile(
    spark: SparkSession, data_dir: str, model: str = MAIN_MODEL
) -> DataFrame:
    """Summarize the central tendency, spread and credit ranges of each term's forecasts."""
    return evaluation.forecast_profile(
        _load_model_errors(spark, data_dir, model), by=["term_order"]
    )


def error_exemplars(
    spark: SparkSession, data_dir: str, model: str = MAIN_MODEL
) -> DataFrame:
    """Select a model's best, median and worst past forecasts for inspection."""
    errors = _load_model_errors(spark, data_dir, model).select(
        *_PAIR_COLUMNS, "pred_completed", "abs_error"
    )
    return residuals.select_error_examples(errors, _PAIR_KEY)


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert three models' past predicted rates to credits, per model and for two blends."""
    forecast_cols = alias_columns(evaluation.blended_forecasts(BLEND_WEIGHTS))
    blended_df = _load_matched_forecasts(spark, data_dir).select(
        *_PAIR_COLUMNS, *forecast_cols
    )
    return blended_df.withColumnsRenamed(
        {model: f"credits_{model}" for model in BLEND_WEIGHTS}
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the past models and their blends on the same rows, and export the ranking."""
    leaderboard = evaluation.leaderboard(
        _load_all_model_errors(spark, data_dir), singles=list(BLEND_WEIGHTS)
    )
    OutputFolder(spark, output_dir).write_reports(
        {"leaderboard": leaderboard.orderBy("model_rank")}
    )
    return leaderboard


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the absolute error of every past model and blend, in one pass."""
    errors = _load_all_model_errors(spark, data_dir)
    abs_errors = errors.select(
        col("model").alias("series"), col("abs_error").alias("value")
    )
    percentiles = approx_percentiles(abs_errors, residuals.ERROR_PERCENTILES)
    return percentiles.withColumnsRenamed({"series": "model", "n_values": "n_rows"})


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest heuristic credit forecasts per term to set the baseline a model must beat."""
    return evaluation.backtest_baselines(DataFolder(spark, data_dir).history_features())


def evaluate_forecast_file(
    spark: SparkSession,
    data_dir: str,
    forecast_file: str,
    term: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate a credit forecast file, such as the main job's output, against a term's actuals.

    Each numeric forecast is joined to every cleaned record of its student in that term, and
    forecasts are not clamped. Returns one row with error statistics and counts of unparseable and
    unmatched lines. Details are written to the ``forecast_pairs`` and ``error_histogram`` reports.
    """
    data = DataFolder(spark, data_dir)
    forecast = col("pred_completed")
    raw_forecasts = read_forecast_file(spark, forecast_file)
    actuals = repair_records(data.records).filter(col("term_order") == term)
    joined_df = materialize(
        raw_forecasts.withColumn("pred_completed", parse_number(forecast)).join(
            actuals.select("student_id", "record_id", *CREDITS), "student_id", "left"
        )
    )
    is_matched = col("record_id").isNotNull()
    parsed_df = joined_df.filter(forecast.isNotNull())
    matched_df = join_admissions(parsed_df.filter(is_matched), data.admissions)
    selected_df = matched_df.select(
        *RECORD_KEY, "student_id", *CREDITS, "pred_completed"
    )
    errors = materialize(evaluation.with_errors(selected_df, forecast))
    histogram = residuals.residual_histogram(errors).orderBy("bin")
    reports = {"forecast_pairs": errors, "error_histogram": histogram}
    OutputFolder(spark, output_dir).write_reports(reports)

    summary = residuals.error_summary(errors)
    if not summary.first().n_rows:
        logger.warning("No student of %s has a record in term %d", forecast_file, term)
    n_lines, n_parsed = raw_forecasts.agg(
        count("*"), count(parse_number(forecast))
    ).first()
    counts = {
        "n_lines": n_lines,
        "n_unreadable": n_lines - n_parsed,
        "n_unmatched": parsed_df.filter(~is_matched).count(),
    }
    return summary.select(
        *(lit(n).cast("long").alias(name) for name, n in counts.items()), "*"
    )


def _load_model_errors(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return evaluation.model_errors(
        data.past_forecasts, data.records, data.admissions, model
    )


def _load_matched_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    models = list(BLEND_WEIGHTS)
    return evaluation.match_forecasts(
        data.past_forecasts, data.records, data.admissions, models
    )


def _load_all_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast_cols = evaluation.blended_forecasts(BLEND_WEIGHTS)
    return evaluation.errors_by_model(
        _load_matched_forecasts(spark, data_dir), forecast_cols
    )
