"""Tests that physical plans retain the optimizations needed for large and skewed data."""

import re
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, when

from termwise.columns import RECORD_KEY
from termwise.models.inputs import build_matrix
from termwise.operators import residuals
from termwise.operators.joins import broadcast_if_small, null_safe_join
from termwise.operators.quality import clean_with_metrics
from termwise.operators.sequences import SKEW_THRESHOLD_SETTING
from termwise.operators.shapes import create_local_table
from termwise.plans import backtests, features, reports
from termwise.plans.loading import DataFolder
from termwise.plans.staging import merge_records
from termwise.sources.keyed_table import KeyedTable
from termwise.sources.tables import ADMISSIONS, PAST_FORECASTS, RECORDS
from termwise.streaming import records as streams
from termwise.streaming.arrivals import Inbox, StreamTarget
from tests.awkward_tables import HOT_STUDENT_ID
from tests.support import final_plan, session_settings, shuffled_bytes

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# AQE thresholds for splitting skewed partitions, scaled down to the test data.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, medium_dir, tmp_path_factory):
    """Copy the medium dataset, assigning half of the records to a single student ID and term."""
    output_dir = str(tmp_path_factory.mktemp("skewed"))
    hot_key = {"student_id": HOT_STUDENT_ID, "term": "HK1 2023-2024"}
    skewed_columns = {
        name: when(F.hash("record_id") > 0, value).otherwise(col(name))
        for name, value in hot_key.items()
    }
    records_df = RECORDS.read(spark, medium_dir).withColumns(skewed_columns)
    records_df.repartition(8).write.parquet(RECORDS.path(output_dir))
    for table in (ADMISSIONS, PAST_FORECASTS):
        table.read(spark, medium_dir).write.parquet(table.path(output_dir))
    return output_dir


@pytest.mark.parametrize(
    ("job", "n_joins"),
    [
        (reports.method_summary, 1),
        (reports.cohort_progress, 1),
        (backtests.blend_forecasts, 2),
    ],
)
def test_hot_student_id_triggers_skew_join(spark, skewed_dir, job, n_joins):
    with session_settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        assert final_plan(job(spark, skewed_dir)).count("skew=true") == n_joins


def test_aggregate_lookup_uses_skew_join(spark, skewed_dir):
    records_df = RECORDS.read(spark, skewed_dir)
    with session_settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        joined_df = null_safe_join(
            records_df, records_df.groupBy("student_id").count(), ["student_id"]
        )
        assert "skew=true" in final_plan(joined_df)


def test_broadcasts_only_tables_within_size_limit(spark):
    df = spark.range(100)
    lookup_df = spark.range(100).withColumn("text", lit("x" * 1_000))
    with session_settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" in final_plan(
            null_safe_join(df, broadcast_if_small(lookup_df), ["id"])
        )
        assert "Broadcast" not in final_plan(
            null_safe_join(df, broadcast_if_small(lookup_df, 9_999), ["id"])
        )


def test_features_reuse_join_partitioning(spark, small_dir):
    plan = final_plan(features.feature_table(spark, small_dir))
    assert (
        len(re.findall(r"Exchange hashpartitioning", plan))
        == plan.count("Exchange")
        == 2
    )
    assert plan.count("Window [") == 1 and "Python" not in plan


def test_features_for_all_splits_reuse_join_partitioning(spark, small_dir):
    plan = final_plan(
        DataFolder(spark, small_dir, with_scoring=True).roster.featured_sets()
    )
    assert "Exchange" not in plan[: plan.index("Join")]


def test_expected_credits_use_partial_aggregation_before_shuffle(spark, small_dir):
    plan = final_plan(features.expected_credits_next_term(spark, small_dir))
    assert "Exchange" not in plan[: plan.index("Join")]
    [scan] = re.finditer(r"FileScan.*completed:string", plan)
    assert (
        "partial_sum" in plan[plan.rindex("Exchange", 0, scan.start()) : scan.start()]
    )


def test_cleaning_metrics_add_no_extra_scans_or_joins(spark, small_dir):
    data = DataFolder(spark, small_dir)
    plan = final_plan(clean_with_metrics(data.records, data.admissions, Observation()))
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 1)


def test_model_matrix_fits_category_codes_without_joining_all_records(
    spark, medium_dir
):
    roster = DataFolder(spark, medium_dir, with_scoring=True).roster
    record_level_bytes = shuffled_bytes(
        spark, lambda: build_matrix(roster.featured_sets())
    )
    student_level_bytes = shuffled_bytes(
        spark, lambda: features.model_matrix(spark, medium_dir)
    )
    assert student_level_bytes < record_level_bytes / 2


def test_error_statistics_avoid_shuffling_full_input(spark):
    errors_df = spark.range(0, 1_000_000, 1, 2).withColumns(
        {"error": rand(1), "by": lit("x")}
    )
    compute_box_stats = partial(residuals.error_boxes, by="by")
    for summarize in (
        residuals.residual_profile,
        residuals.residual_histogram,
        compute_box_stats,
    ):
        assert shuffled_bytes(spark, lambda: summarize(errors_df).collect()) < 3_000_000


def test_small_batch_shuffle_size_is_independent_of_stored_table_size(
    spark, small_dir, medium_dir, tmp_path
):
    rows = [(-n, f"new {n}", "20231", "3", "3", "10", "5") for n in range(1, 11)]
    batch_df = create_local_table(spark, rows, RECORDS.schema)

    def measure_shuffles(data_dir, output_dir):
        data = DataFolder(spark, data_dir)
        standings_table = KeyedTable(
            spark, str(output_dir / "standings"), ["student_id"]
        )
        feature_table = KeyedTable(spark, str(output_dir / "features"), RECORD_KEY)
        streams.upsert_standings(data.records, data.admissions, standings_table)
        merge_records(data.roster, feature_table)
        steps = [
            lambda: streams.clean_batch(batch_df, data.admissions).collect(),
            lambda: streams.compute_batch_errors(
                batch_df, data.admissions, data.past_forecasts
            ).collect(),
            lambda: streams.upsert_standings(
                batch_df, data.admissions, standings_table
            ),
            lambda: merge_records(
                replace(data.roster, records=batch_df), feature_table
            ),
        ]
        with session_settings(spark, NO_BROADCAST_CONF):
            return [shuffled_bytes(spark, step) for step in steps]

    small_bytes = measure_shuffles(small_dir, tmp_path / "small")
    medium_bytes = measure_shuffles(medium_dir, tmp_path / "tenfold")
    assert min(small_bytes) > 0 and medium_bytes == pytest.approx(small_bytes, rel=0.1)


def test_hot_student_id_triggers_skew_join_in_stream(spark, skewed_dir, tmp_path):
    plans = []

    def clean_and_capture_plan(batch_df):
        cleaned_df = streams.clean_batch(batch_df, ADMISSIONS.read(spark, skewed_dir))
        plans.append(
            final_plan(cleaned_df.groupBy("admit_year").agg(F.max("record_id")))
        )
        return cleaned_df

    stream_df = Inbox(RECORDS.path(skewed_dir)).read(spark, RECORDS)
    with session_settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        StreamTarget(str(tmp_path)).append(
            stream_df, clean_and_capture_plan
        ).awaitTermination()
    assert "skew=true" in plans[0]


def test_skewed_history_without_admission_is_not_hash_partitioned(spark, small_dir):
    roster = DataFolder(spark, small_dir).roster
    student_id_or_null = when(F.hash("record_id") > 0, col("student_id"))
    roster = replace(
        roster, records=roster.records.withColumn("student_id", student_id_or_null)
    )
    plans = {}

    def capture_plan(roster_subset, skewed_groups):
        plans[skewed_groups.exist] = final_plan(roster_subset.panel())
        return roster_subset.panel()

    with session_settings(spark, NO_BROADCAST_CONF | {SKEW_THRESHOLD_SETTING: "1000"}):
        assert roster.along_histories(capture_plan).count() == roster.panel().count()
    assert "hashpartitioning" in plans[False] and "hashpartitioning" not in plans[True]


def test_latest_snapshot_uses_partial_aggregation_before_shuffle(spark, small_dir):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = final_plan(reports.latest_snapshot(spark, small_dir))
    assert plan.count("partial_max_by") == plan.count("Exchange") == 2


def test_report_scans_prune_unused_columns(spark, small_dir):
    plan = final_plan(reports.risk_distribution(spark, small_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "student_id:string",
        "student_id:string,registered:string,completed:string",
    ]


def test_student_filter_is_pushed_down_to_both_scans(spark, small_dir):
    plan = final_plan(reports.student_history(spark, small_dir, [HOT_STUDENT_ID]))
    assert plan.count(f"EqualTo(student_id,{HOT_STUDENT_ID})") == 2
