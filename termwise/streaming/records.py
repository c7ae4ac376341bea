"""Streaming queries that incrementally update tables as term records arrive.

No query uses a watermark: terms are never finalized, so late records are always processed. Each
micro-batch prefilters the static tables to its student IDs, so only matching rows are shuffled.
Cleaning skips the prefilter and reads the batch once if it is at least as large as admissions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sqrt
from pyspark.sql.streaming import StreamingQuery

from termwise.functions.accuracy import is_within_one_credit
from termwise.functions.numbers import percent
from termwise.models.settings import MEMBER_A
from termwise.operators.cleaning import clean_records
from termwise.operators.cohorts import term_trend
from termwise.operators.evaluation import model_errors
from termwise.operators.joins import build_key_prefilter
from termwise.operators.students import newer_standings, latest_standings
from termwise.sources.keyed_table import KeyedTable
from termwise.streaming.arrivals import StreamTarget, a_state_store_per_core

_ERROR_SUM_COLUMNS = (
    "n_rows",
    "sum_error",
    "sum_abs_error",
    "sum_squared_error",
    "n_within_1",
)


def start_cleaning(
    records: DataFrame, admissions: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Start a query that cleans incoming records and appends them to the target table."""
    return target.append(records, lambda batch: clean_batch(batch, admissions))


def clean_batch(records: DataFrame, admissions: DataFrame) -> DataFrame:
    """Clean one micro-batch of raw records."""
    prefilter = build_key_prefilter(records, "student_id", for_table=admissions)
    return clean_records(records, prefilter(admissions))


def start_term_trend(records: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Start a query that updates per-term means. State is one row of running sums per term label."""
    table = _trend_table(records.sparkSession, target)
    with a_state_store_per_core(records.sparkSession):
        return target.for_each_batch(
            term_trend(records), lambda updates, _: table.upsert(updates)
        )


def read_term_trend(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the current per-term aggregates written by :func:`start_term_trend`."""
    return _trend_table(spark, target).read()


def _trend_table(spark: SparkSession, target: StreamTarget) -> KeyedTable:
    return KeyedTable(spark, target.table, ["term"])


def start_standings(
    records: DataFrame, admissions: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Start a query that upserts each student's latest record and risk status.

    A stored row is only replaced by one that is later in the student's history, so late-arriving
    older records and replayed batches have no effect.
    """
    table = _standings_table(records.sparkSession, target)
    return target.for_each_batch(
        records, lambda batch, _: upsert_standings(batch, admissions, table)
    )


def upsert_standings(
    records: DataFrame, admissions: DataFrame, table: KeyedTable
) -> None:
    """Upsert the latest standings from one micro-batch of raw records."""
    prefilter = build_key_prefilter(records, "student_id")
    updates = latest_standings(records, prefilter(admissions))
    table.upsert(
        newer_standings(updates, table.read(prefilter)) if table.exists() else updates
    )


def read_standings(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the current standings written by :func:`start_standings`."""
    return _standings_table(spark, target).read()


def _standings_table(spark: SparkSession, target: StreamTarget) -> KeyedTable:
    return KeyedTable(spark, target.table, ["student_id"], looked_up_by=["student_id"])


def start_forecast_metrics(
    records: DataFrame,
    admissions: DataFrame,
    forecasts: DataFrame,
    target: StreamTarget,
    model: str = MEMBER_A.name,
) -> StreamingQuery:
    """Start a query that updates per-term accuracy metrics for a model's past forecasts.

    Running sums are stored in the table because stateful queries run without adaptive query
    execution (AQE), which the joins need to handle skew from shared student IDs.
    """
    table = _error_sums_table(records.sparkSession, target)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        add_error_sums(
            compute_batch_errors(batch, admissions, forecasts, model), batch_id, table
        )

    return target.for_each_batch(records, process_batch)


def compute_batch_errors(
    records: DataFrame,
    admissions: DataFrame,
    forecasts: DataFrame,
    model: str = MEMBER_A.name,
) -> DataFrame:
    """Compute a model's forecast errors for one micro-batch of raw records."""
    prefilter = build_key_prefilter(records, "student_id")
    return model_errors(prefilter(forecasts), records, prefilter(admissions), model)


def add_error_sums(errors: DataFrame, batch_id: int, table: KeyedTable) -> None:
    """Add a batch's errors to the per-term running sums, skipping batches already applied."""
    sums = errors.groupBy("term_order").agg(
        count("*").alias("n_rows"),
        F.sum("error").alias("sum_error"),
        F.sum("abs_error").alias("sum_abs_error"),
        F.sum(F.pow("error", 2)).alias("sum_squared_error"),
        count_if(is_within_one_credit()).alias("n_within_1"),
    )
    if table.exists():
        existing_sums = table.read()
        if not existing_sums.filter(col("batch_id") >= batch_id).isEmpty():
            return
        sums_by_term = sums.unionByName(existing_sums.drop("batch_id")).groupBy(
            "term_order"
        )
        sums = sums_by_term.agg(
            *(F.sum(name).alias(name) for name in _ERROR_SUM_COLUMNS)
        )
    table.replace(sums.withColumn("batch_id", lit(batch_id).cast("long")))


def read_forecast_metrics(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Return per-term accuracy metrics from the sums written by :func:`start_forecast_metrics`."""
    sums = _error_sums_table(spark, target).read()
    n_rows = col("n_rows")
    return sums.select(
        "term_order",
        n_rows,
        sqrt(col("sum_squared_error") / n_rows).alias("rmse"),
        (col("sum_abs_error") / n_rows).alias("mae"),
        (col("sum_error") / n_rows).alias("mean_error"),
        percent(col("n_within_1"), n_rows).alias("within_1_pct"),
    )


def _error_sums_table(spark: SparkSession, target: StreamTarget) -> KeyedTable:
    return KeyedTable(spark, target.table, ["term_order"])
