"""Jobs that derive features and model inputs from student histories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termwise.columns import CATEGORIES, LABEL, RECORD_KEY, TRAIN, get_existing_columns
from termwise.concurrency import run_together
from termwise.models.inputs import NUMERIC_INPUTS, build_matrix
from termwise.operators.cleaning import join_admissions, repair_records
from termwise.operators.correlation import correlations_with
from termwise.operators.drift import input_drift
from termwise.operators.encoding import (
    CODES_SCHEMA,
    encode_categories,
    code_name,
    fit_category_codes,
)
from termwise.operators.features import (
    CREDIT_FEATURES,
    LAG_FEATURES,
    TREND_FEATURES,
    expected_credits,
)
from termwise.operators.splits import Calendar, in_set, split_by_term
from termwise.plans.loading import DataFolder
from termwise.sources.reports import OutputFolder


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19 admission, history, trend and risk features for each cleaned record."""
    return DataFolder(spark, data_dir).roster.feature_table()


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the student's lagged results and derived flags for each cleaned record."""
    return _history_columns(spark, data_dir, *LAG_FEATURES)


def gpa_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend and volatility of a student's grades prior to each term."""
    return _history_columns(spark, data_dir, *TREND_FEATURES)


def credit_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a student's cumulative credit debt, pace and load prior to each term."""
    return _history_columns(spark, data_dir, "registered", *CREDIT_FEATURES)


def _history_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    features_df = DataFolder(spark, data_dir).history_features()
    return features_df.select(*RECORD_KEY, "student_id", "term_order", *columns)


def expected_credits_next_term(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Forecast the upcoming term from the historical credit failure rate, without a model."""
    data = DataFolder(spark, data_dir, calendar, with_scoring=True)
    return expected_credits(data.records, data.admissions, data.registrations, calendar)


def category_codes(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Fit an integer encoding for the category values that occur in the training terms."""
    return _training_codes(DataFolder(spark, data_dir, calendar))


def _training_codes(data: DataFolder) -> DataFrame:
    train_df = split_by_term(repair_records(data.records), data.calendar).filter(
        in_set(TRAIN)
    )
    # Categorical columns come from admissions, so one row per student covers every value.
    students_df = join_admissions(
        train_df.select("student_id").distinct(), data.admissions
    )
    return fit_category_codes(
        students_df, get_existing_columns(students_df, CATEGORIES)
    )


def encode_with_saved_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Save the fitted category codes, then encode the registrations using only the saved copy."""
    path = OutputFolder(spark, output_dir).path("category_codes")
    category_codes(spark, data_dir, calendar).write.parquet(path, mode="overwrite")
    scoring_df = DataFolder(spark, data_dir, calendar, with_scoring=True).scoring_rows()
    category_cols = get_existing_columns(scoring_df, CATEGORIES)
    encoded_df = encode_categories(
        scoring_df, spark.read.schema(CODES_SCHEMA).parquet(path), category_cols
    )
    return encoded_df.select(
        "registration_id", "admission_id", "student_id", *map(code_name, category_cols)
    )


def model_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Build inputs and labels for all splits; the ``model_inputs`` report lists the inputs."""
    data = DataFolder(spark, data_dir, calendar, with_scoring=True)
    steps = [data.roster.featured_sets, partial(_training_codes, data)]
    matrix = build_matrix(*run_together(spark, steps))
    OutputFolder(spark, output_dir).write_reports(
        {"model_inputs": matrix.inputs.listing()}
    )
    return matrix.rows


def feature_label_correlation(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Compute each numeric input's correlation with the label over the training terms."""
    features_df = DataFolder(spark, data_dir, calendar).roster.featured_sets()
    return correlations_with(features_df.filter(in_set(TRAIN)), NUMERIC_INPUTS, LABEL)


def input_drift_report(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Measure each input's drift in the validation and upcoming terms relative to training."""
    matrix = DataFolder(spark, data_dir, calendar, with_scoring=True).matrix()
    return input_drift(matrix.rows, matrix.inputs.numeric, matrix.inputs.coded)
