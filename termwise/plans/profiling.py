"""Jobs that profile the raw tables. Numeric strings are parsed, but no values are repaired."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from termwise.columns import CREDITS, GRADES, RECORD_KEY, SCORES
from termwise.functions.credits import completion_pct
from termwise.operators import admissions, correlation, distributions, quantiles
from termwise.operators.cleaning import parse_numbers
from termwise.operators.correlation import Moments
from termwise.operators.distributions import histograms, fixed_width_bin
from termwise.operators.quality import missing_values, profile_columns
from termwise.operators.quantiles import QUARTILES, summarize_counts, count_values
from termwise.operators.shapes import (
    materialize_summary,
    melt,
    alias_columns,
    create_local_table,
    union_tables,
)
from termwise.sources.reports import OutputFolder
from termwise.sources.tables import ADMISSIONS, RECORDS
from termwise.workspace import materialize

RECORD_MEASURES = (*GRADES, *CREDITS)
ADMISSION_MEASURES = ("admit_year", *SCORES)
JOINT_MEASURES = (*RECORD_MEASURES, *SCORES)

GRADE_STEPS_PER_POINT = 10
FINE_BINS = 50
COARSE_BINS = 30


def profile_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each raw column's type, size and missing values, and export incomplete columns."""
    profile_df = materialize_summary(_profile_raw_tables(spark, data_dir))
    OutputFolder(spark, output_dir).write_reports(
        {"missing_values": missing_values(profile_df)}
    )
    return profile_df


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw columns that have missing values, least complete first."""
    return missing_values(_profile_raw_tables(spark, data_dir))


def _profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tables as stored, including columns outside the declared schema."""
    return union_tables(
        profile_columns(spark.read.parquet(table.path(data_dir)), table.name)
        for table in (RECORDS, ADMISSIONS)
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric raw column."""
    summary_df = summarize_counts(
        count_values(_load_all_measures(spark, data_dir)), QUARTILES
    )
    summary_df = summary_df.withColumnRenamed("std_sample", "std_value")
    zero_counts = [(name, 0) for name in (*RECORD_MEASURES, *ADMISSION_MEASURES)]
    defaults_df = create_local_table(
        spark, zero_counts, "series string, n_values bigint"
    )
    stat_cols = (
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )
    return (
        union_tables([summary_df, defaults_df])
        .groupBy(col("series").alias("column_name"))
        .agg(*(F.max(name).alias(name) for name in stat_cols))
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric raw column in one pass, with a bounded rank error."""
    quartiles_df = quantiles.approx_percentiles(
        _load_all_measures(spark, data_dir), (25, 50, 75)
    )
    return quartiles_df.withColumnRenamed("series", "column_name")


def completion_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median of the records' completion percentages."""
    counts_df = count_values(
        _melt_to_series(_load_numeric_records(spark, data_dir), ["completion_pct"])
    )
    null_count_df = counts_df.filter(col("value").isNull()).select(
        col("n").alias("n_skipped")
    )
    stats_df = union_tables(
        [summarize_counts(counts_df, {"median": 0.5}), null_count_df]
    )
    return stats_df.agg(
        *(
            coalesce(F.max(name), lit(0)).alias(name)
            for name in ("n_values", "n_skipped")
        ),
        F.max("mean_value").alias("mean_pct"),
        F.max("median").alias("median_pct"),
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-width histograms of scores, grades, credits and completion percentages."""
    record_values_df = _melt_to_series(
        _load_numeric_records(spark, data_dir), [*RECORD_MEASURES, "completion_pct"]
    )
    values_df = record_values_df.unionByName(
        _melt_to_series(_load_numeric_admissions(spark, data_dir), SCORES)
    )
    bins = dict.fromkeys((*SCORES, *GRADES, "completion_pct"), FINE_BINS)
    bins |= dict.fromkeys(CREDITS, COARSE_BINS)
    return histograms(count_values(values_df), bins).drop("density")


def exam_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build density histograms of entry and cut-off scores for national-exam admissions."""
    return histograms(
        count_values(_load_exam_scores(spark, data_dir)),
        dict.fromkeys(SCORES, COARSE_BINS),
    )


def grade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of term and cumulative grades with a bin width of 0.1."""
    return (
        _melt_to_series(_load_numeric_records(spark, data_dir), GRADES)
        .dropna()
        .groupBy(
            "series", fixed_width_bin(col("value"), GRADE_STEPS_PER_POINT).alias("bin")
        )
        .agg(count("*").alias("n_values"))
        .withColumn("bin_start", col("bin") / GRADE_STEPS_PER_POINT)
        .select("series", "bin", "bin_start", "n_values")
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed density curves for grades, credits and national-exam scores.

    For grades, ``scaled_count`` is the density scaled to the counts in :func:`grade_histogram`.
    """
    record_values_df = _melt_to_series(
        _load_numeric_records(spark, data_dir), RECORD_MEASURES
    )
    counts_df = count_values(
        record_values_df.unionByName(_load_exam_scores(spark, data_dir))
    )
    count_per_bin = col("density") * col("n_values") / GRADE_STEPS_PER_POINT
    scaled_count = when(col("series").isin(*GRADES), count_per_bin)
    return (
        distributions.density_curves(counts_df)
        .withColumn("scaled_count", scaled_count)
        .drop("n_values")
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for credits and entry scores."""
    return quantiles.box_summary(_box_plot_counts(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credits and entry scores outside the box plot whiskers, with their counts."""
    return quantiles.box_outliers(_box_plot_counts(spark, data_dir))


def _box_plot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    credits_df = _melt_to_series(_load_numeric_records(spark, data_dir), CREDITS)
    return count_values(
        credits_df.unionByName(
            _melt_to_series(_load_numeric_admissions(spark, data_dir), ["entry_score"])
        )
    )


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 2D histograms of completed credits against registered credits and grades."""
    records_df = _load_numeric_records(spark, data_dir)
    binned_df = records_df.withColumn(
        "completed_bin", fixed_width_bin(col("completed"))
    )
    x_bins = {
        name: fixed_width_bin(col(name), GRADE_STEPS_PER_POINT) for name in GRADES
    }
    x_bins["registered"] = fixed_width_bin(col("registered"))
    return (
        melt(binned_df, x_bins, "x_column", "x_bin", keep=["completed_bin"])
        .dropna()
        .groupBy("x_column", "x_bin", "completed_bin")
        .agg(count("*").alias("n_records"))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of grades and credits over pairwise-complete records."""
    return correlation.correlation_matrix(
        _load_numeric_records(spark, data_dir), RECORD_MEASURES
    )


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complete-case means, covariances and correlations of grades, credits and scores."""
    return Moments.of(
        _load_complete_cases(spark, data_dir), JOINT_MEASURES
    ).covariance_table(spark)


def standardized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the grades, credits and scores of complete cases to z-scores."""
    complete_df = materialize(_load_complete_cases(spark, data_dir))
    return complete_df.select(
        *RECORD_KEY, *alias_columns(Moments.of(complete_df, JOINT_MEASURES).z_scores())
    )


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the standardized measures and return component variances and loadings."""
    moments = Moments.of(_load_complete_cases(spark, data_dir), JOINT_MEASURES)
    return correlation.component_table(spark, moments)


def principal_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project complete cases onto the fewest components that explain over 90% of the variance."""
    complete_df = materialize(_load_complete_cases(spark, data_dir))
    scores = correlation.component_scores(Moments.of(complete_df, JOINT_MEASURES))
    return complete_df.select(*RECORD_KEY, *alias_columns(scores))


def _load_numeric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = parse_numbers(RECORDS.read(spark, data_dir), RECORD_MEASURES)
    return parsed_df.withColumn("completion_pct", completion_pct())


def _load_numeric_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_numbers(ADMISSIONS.read(spark, data_dir), SCORES)


def _melt_to_series(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return melt(
        df, {name: col(name).cast("double") for name in columns}, "series", "value"
    )


def _load_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    admission_values_df = _melt_to_series(
        _load_numeric_admissions(spark, data_dir), ADMISSION_MEASURES
    )
    return _melt_to_series(
        _load_numeric_records(spark, data_dir), RECORD_MEASURES
    ).unionByName(admission_values_df)


def _load_exam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _melt_to_series(
        admissions.filter_national_exam(_load_numeric_admissions(spark, data_dir)),
        SCORES,
    )


def _load_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join records to admissions and drop rows with a null or NaN in any of ``JOINT_MEASURES``."""
    joined_df = _load_numeric_records(spark, data_dir).join(
        _load_numeric_admissions(spark, data_dir), "student_id"
    )
    return joined_df.select(*RECORD_KEY, *JOINT_MEASURES).dropna(subset=JOINT_MEASURES)
