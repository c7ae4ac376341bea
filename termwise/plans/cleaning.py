"""Jobs that cast, validate, clean and split the raw tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from termwise.columns import CREDITS, GRADES, LABEL, RECORD_KEY, ROW_KEY
from termwise.functions import terms
from termwise.operators import cleaning, quality
from termwise.operators.cohorts import with_study_time
from termwise.operators.shapes import create_local_table
from termwise.operators.splits import (
    VALIDATION_FRACTION,
    SEED,
    Calendar,
    random_set_type,
)
from termwise.plans.loading import DataFolder
from termwise.sources.reports import OutputFolder
from termwise.sources.tables import RECORDS

logger = logging.getLogger(__name__)


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the term records' string values to numbers without failing on malformed input."""
    return cleaning.cast_records(RECORDS.read(spark, data_dir))


def term_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's term label into a sort key, year, term number and normalized label."""
    term = col("term")
    parsed_df = RECORDS.read(spark, data_dir).select(
        "record_id",
        term,
        terms.term_order(term).alias("term_order"),
        terms.term_year(term).alias("term_year"),
        terms.term_no(term).alias("term_no"),
    )
    return parsed_df.withColumn(
        "term_label", terms.term_label(col("term_year"), col("term_no"))
    )


def quality_counts(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Count the rows that cleaning and splitting will warn about, drop or duplicate."""
    data = DataFolder(spark, data_dir)
    return quality.quality_counts(data.records, data.admissions, calendar)


def clean_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the term records, join admissions and save the panel as ``clean_records``.

    Any existing table is overwritten. Counts of unparseable terms and dropped rows are logged
    and written to the ``cleaning_losses`` report.
    """
    data = DataFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    observation = Observation()
    path = output.path("clean_records")
    panel = quality.clean_with_metrics(data.records, data.admissions, observation)
    panel.write.parquet(path, mode="overwrite")
    _log_cleaning_metrics(spark, observation, output)
    return spark.read.schema(panel.schema).parquet(path)


def _log_cleaning_metrics(
    spark: SparkSession, losses: Observation, output: OutputFolder
) -> None:
    counts = losses.get
    schema = ", ".join(f"{name} bigint" for name in counts)
    output.write_reports(
        {"cleaning_losses": create_local_table(spark, [counts.values()], schema)}
    )
    level = logging.WARNING if any(counts.values()) else logging.INFO
    message = "%d records have an unreadable term; %d empty terms were dropped"
    logger.log(level, message, *counts.values())


def clean_scoring_rows(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Conform forecast-term registrations to the cleaned schema, with 0 for unknown outcomes."""
    return DataFolder(spark, data_dir, calendar, with_scoring=True).scoring_rows()


def terms_since_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the terms and years since admission for each cleaned record."""
    return with_study_time(DataFolder(spark, data_dir).panel()).select(
        *RECORD_KEY,
        "student_id",
        "term",
        "admit_year",
        "terms_since_admission",
        "years_since_admission",
    )


def temporal_split(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Tag past terms TRAIN, the validation term VALID and the registrations TEST, in one table."""
    sets_df = DataFolder(spark, data_dir, calendar, with_scoring=True).roster.sets()
    return sets_df.select(
        "set_type", *ROW_KEY, "student_id", "term_order", *GRADES, *CREDITS, LABEL
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Tag a reproducible random fraction of the cleaned records as VALID and the rest as TRAIN."""
    set_type = random_set_type(RECORD_KEY, share, seed).alias("set_type")
    panel = DataFolder(spark, data_dir).panel()
    return panel.select(*RECORD_KEY, "student_id", "term_order", set_type)
