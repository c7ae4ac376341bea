"""Entry points for the streaming jobs.

Each job monitors ``inbox`` for Parquet files, reads any static tables from ``data_dir`` and stores
its output table and checkpoint in its own subdirectory of ``output_dir``. A rerun resumes from the
checkpoint. Each job returns its output table once the query terminates.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from termwise.models.settings import MEMBER_A
from termwise.models.training import RunOptions
from termwise.operators.splits import Calendar
from termwise.plans.loading import DataFolder
from termwise.sources.tables import RECORDS, REGISTRATIONS
from termwise.streaming import records, registrations
from termwise.streaming.arrivals import Inbox, StreamTarget


def stream_clean_records(
    spark: SparkSession, data_dir: str, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Clean term records as they arrive, and append each to the cleaned table exactly once."""
    data = DataFolder(spark, data_dir)
    target = _build_stream_target(inbox, output_dir, "cleaning_stream")
    records.start_cleaning(
        inbox.read(spark, RECORDS), data.admissions, target
    ).awaitTermination()
    return target.appended(spark)


def stream_term_trend(spark: SparkSession, inbox: Inbox, output_dir: str) -> DataFrame:
    """Update per-term means as term records arrive."""
    target = _build_stream_target(inbox, output_dir, "term_trend_stream")
    records.start_term_trend(inbox.read(spark, RECORDS), target).awaitTermination()
    return records.read_term_trend(spark, target)


def stream_latest_snapshot(
    spark: SparkSession, data_dir: str, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Update each student's academic standing and risk status as term records arrive."""
    data = DataFolder(spark, data_dir)
    target = _build_stream_target(inbox, output_dir, "standings_stream")
    records.start_standings(
        inbox.read(spark, RECORDS), data.admissions, target
    ).awaitTermination()
    return records.read_standings(spark, target)


def stream_forecast_metrics(
    spark: SparkSession,
    data_dir: str,
    inbox: Inbox,
    output_dir: str,
    model: str = MEMBER_A.name,
) -> DataFrame:
    """Update accuracy metrics for a model's past forecasts as term results arrive."""
    data = DataFolder(spark, data_dir)
    target = _build_stream_target(inbox, output_dir, f"accuracy_of_{model}")
    query = records.start_forecast_metrics(
        inbox.read(spark, RECORDS), data.admissions, data.past_forecasts, target, model
    )
    query.awaitTermination()
    return records.read_forecast_metrics(spark, target)


def stream_score_registrations(
    spark: SparkSession,
    data_dir: str,
    inbox: Inbox,
    output_dir: str,
    options: RunOptions = RunOptions(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Score registrations as they arrive. The first run trains a model and saves the artifacts."""
    data = DataFolder(spark, data_dir, calendar)
    target = _build_stream_target(inbox, output_dir, "scoring_stream")
    artifacts = registrations.ScoringArtifacts(spark, target.folder)
    if not artifacts.exists():
        artifacts.prepare(data.matrix(with_grades=True), options)
    stream_df = inbox.read(spark, REGISTRATIONS)
    target.append(stream_df, artifacts.scorer(data.admissions)).awaitTermination()
    return target.appended(spark)


def _build_stream_target(inbox: Inbox, output_dir: str, name: str) -> StreamTarget:
    return StreamTarget(posixpath.join(output_dir, name), inbox.every)
