"""Jobs that train on past terms and forecast completed credits for the upcoming term."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from termwise.columns import TEST, TRAIN, VALID, get_existing_columns
from termwise.concurrency import run_together
from termwise.models.boosting import row_weight
from termwise.models.forecaster import Forecaster
from termwise.models.imported import ImportedModel
from termwise.models.settings import ENSEMBLE, FULL, MEMBER_A, WEIGHTED, Budget, Member
from termwise.models.training import MODEL_FOLDER, RunOptions, TrainingRun, train
from termwise.operators.risk import early_warnings
from termwise.operators.splits import Calendar, in_set
from termwise.operators.students import latest_standings
from termwise.plans.loading import DataFolder
from termwise.plans.staging import load_saved_matrix
from termwise.sources.reports import OutputFolder, to_registrar_format
from termwise.workspace import materialize


def forecast_credits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Train on past terms, validate on the latest and forecast the upcoming term.

    This is the main job. ``options`` configures the ensemble members, tuning, saving and budget.
    Metrics, feature importances, the registrar's forecast file and the model are written to the
    run's folder in ``output_dir``, and the run is appended to the run log. If there are no
    registrations, only the validation set is scored.

    Returns:
        The VALID and TEST rows with ``pred_rate`` and ``pred_completed``.
    """
    _, forecasts_df = _run(spark, data_dir, output_dir, options, calendar)
    return forecasts_df


def forecast_credits_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    members: Sequence[Member] = ENSEMBLE,
    budget: Budget = FULL,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Run the main job with a weighted ensemble of ``members``."""
    options = RunOptions(members, budget=budget)
    return forecast_credits(spark, data_dir, output_dir, options, calendar)


def forecast_credits_tuned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: Member = MEMBER_A,
    budget: Budget = FULL,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Run the main job with hyperparameter tuning; add the best trial and its RMSE to each row."""
    options = RunOptions([member], tune=True, budget=budget)
    run, forecasts_df = _run(spark, data_dir, output_dir, options, calendar)
    best = run.searches[member.name].best
    return forecasts_df.withColumns(
        {"best_trial": lit(best.number), "best_rmse": lit(best.rmse)}
    )


def forecast_credits_weighted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Run the main job with credit-based sample weights and unordered categorical features."""
    options = RunOptions([WEIGHTED], budget=budget)
    run, forecasts_df = _run(spark, data_dir, output_dir, options, calendar)
    train_weight = run.matrix.of_training(F.sum(row_weight()))
    return forecasts_df.withColumn("train_weight", lit(train_weight).cast("long"))


def _run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    options: RunOptions,
    calendar: Calendar,
) -> tuple[TrainingRun, DataFrame]:
    data = DataFolder(spark, data_dir, calendar, with_scoring=True)
    run = train(data.matrix(), options)
    forecasts_df = run.forecast(VALID, TEST)
    run.publish(forecasts_df, OutputFolder(spark, output_dir))
    return run, forecasts_df


def forecast_from_saved_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Run the main job from the saved feature stage, validating on a random 20% holdout.

    The raw tables are read only if ``output_dir`` has no feature stage yet. A student's later
    terms can be used for training while an earlier one is held out, so temporal leakage makes
    the metrics optimistic.
    """
    output = OutputFolder(spark, output_dir)
    run = train(load_saved_matrix(spark, data_dir, output), options)
    forecasts_df = run.forecast(TRAIN, VALID, TEST)
    run.publish(forecasts_df, output)
    original_set_type = when(in_set(TEST), TEST).otherwise(TRAIN)
    return forecasts_df.withColumns(
        {"set_type": original_set_type, "held_out": in_set(VALID)}
    )


def score_registrations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Forecast the upcoming term with a saved model, without training.

    Uses the model in ``model_dir`` if given. Otherwise, uses the latest model in the
    ``saved_models`` and ``saved_trees`` tables and adds ``model_id`` and ``raw_output`` columns.
    """
    data = DataFolder(spark, data_dir, calendar, with_scoring=True)
    model = Forecaster.load(spark, model_dir) if model_dir else data.newest_model()
    scoring_df = data.roster.featured_sets().filter(in_set(TEST))
    return _score(model, scoring_df, OutputFolder(spark, output_dir))


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Train and save a model, then reload it to forecast the upcoming term.

    ``pred_before_save`` holds the in-memory model's forecast, to verify a lossless round trip.
    """
    output = OutputFolder(spark, output_dir).subfolder(options.name)
    matrix = DataFolder(spark, data_dir, calendar, with_scoring=True).matrix()
    trained_model = train(matrix, options).forecaster
    trained_model.save(output.path(MODEL_FOLDER))
    scoring_df = matrix.featured.filter(in_set(TEST))
    pre_save_df = trained_model.forecast(trained_model.inputs.encode(scoring_df))
    pre_save_df = pre_save_df.select(
        *scoring_df.columns, col("pred_completed").alias("pred_before_save")
    )
    loaded_model = Forecaster.load(spark, output.path(MODEL_FOLDER))
    return _score(loaded_model, pre_save_df, output, keep=["pred_before_save"])


def _score(
    model: Forecaster | ImportedModel,
    scoring_df: DataFrame,
    output: OutputFolder,
    keep: Sequence[str] = (),
) -> DataFrame:
    scored_df = model.forecast(model.inputs.encode(scoring_df))
    output_cols = get_existing_columns(
        scored_df, ("model_id", "raw_output", "pred_rate", "pred_completed")
    )
    forecasts_df = materialize(_as_registrations(scored_df, *output_cols, *keep))
    output.write_reports({"forecasts": to_registrar_format(forecasts_df)})
    return forecasts_df


def _as_registrations(scored_df: DataFrame, *columns: str) -> DataFrame:
    registration_id = col("row_id").alias("registration_id")
    return scored_df.select(
        registration_id, "admission_id", "student_id", "registered", *columns
    )


def early_warning_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Flag at-risk students before the term starts and include their latest risk status.

    The ``early_warnings`` report lists high- and medium-risk students, lowest forecast first.
    """
    data = DataFolder(spark, data_dir, calendar, with_scoring=True)
    status_df = latest_standings(data.records, data.admissions).select(
        "student_id", "risk_status"
    )
    # Statuses don't depend on the model, so compute them concurrently on cores training leaves idle.
    steps = [lambda: train(data.matrix(), options), lambda: materialize(status_df)]
    run, latest_status_df = run_together(spark, steps)
    scored_df = run.forecaster.forecast(run.matrix.subset(TEST))
    forecasts_df = _as_registrations(scored_df, "pred_completed")
    warnings_df = materialize(early_warnings(forecasts_df, latest_status_df))
    at_risk_df = warnings_df.filter(col("pred_status") != "stable")
    sorted_df = at_risk_df.orderBy("pred_pct", "registration_id", "admission_id")
    OutputFolder(spark, output_dir).write_reports({"early_warnings": sorted_df})
    return warnings_df
