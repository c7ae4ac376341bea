"""Tests that a merge avoids redundant scans of the target table and the incoming batch."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, input_file_name

from termwise.operators import joins
from termwise.operators.sequences import SKEW_THRESHOLD_SETTING
from termwise.plans.loading import DataFolder
from termwise.plans.sql import load_statement
from termwise.plans.staging import get_feature_table, merge_records
from termwise.workspace import temporary_tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    rows_read,
    run_sql,
    session_settings,
    write_tables,
)


def make_records(students, term, first_id=0):
    return [
        (n, student, term, "3", "3", "10", "8")
        for n, student in enumerate(students, first_id)
    ]


def merge_and_count_reads(table, directory, records, admissions=()):
    """Merge the records into ``table`` and return the number of rows read by the merge."""
    data_dir = write_tables(directory, academic_records=records, admissions=admissions)
    roster = DataFolder(table.spark, data_dir).roster
    return rows_read(table.spark, lambda: merge_records(roster, table))


def assert_holds_features_of(table, directory, records, admissions=()):
    data_dir = write_tables(directory, academic_records=records, admissions=admissions)
    assert_same_rows(
        collect_rows(table.read()), run_sql(load_statement("feature_table"), data_dir)
    )


@pytest.mark.parametrize("shared", ["shared", None])
def test_merge_splits_skewed_history_without_extra_table_scans(spark, tmp_path, shared):
    students = [f"s{n:05d}" for n in range(20_000)]
    existing = make_records(students + [shared] * 400, "20222")
    incoming = make_records([*students[::30], shared], "20221", first_id=len(existing))
    table = get_feature_table(spark, str(tmp_path / "table"))

    with session_settings(spark, {SKEW_THRESHOLD_SETTING: "50"}):
        merge_and_count_reads(table, tmp_path / "saved", existing)
        n_read = merge_and_count_reads(table, tmp_path / "delivered", incoming)

    assert n_read < 2 * len(existing)
    changes_df = spark.read.parquet(str(max((tmp_path / "table").iterdir())))
    files_df = changes_df.filter(col("student_id").eqNullSafe(shared)).select(
        input_file_name()
    )
    assert max(Counter(files_df.collect()).values()) <= 100
    assert_holds_features_of(table, tmp_path / "all", existing + incoming)


def test_prefilter_with_materialized_keys_avoids_rescanning_batch(spark):
    batch_df = spark.range(20_000).select((col("id") % 600).alias("id"))
    match_counts = []

    def apply_prefilter_twice():
        with temporary_tables(spark) as store:
            prefilter = joins.build_key_prefilter(batch_df, "id", store=store)
            match_counts.extend(
                prefilter(spark.range(start, 1_000)).count() for start in (0, 500)
            )

    assert rows_read(spark, apply_prefilter_twice) < 30_000
    assert match_counts == [600, 100]


def test_merge_handles_malformed_duplicate_and_empty_batches(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 0)
    # The unparseable term and the duplicate admission are synthetic test data.
    admissions = [
        (n, "twice", 2020, "1", "A00", "20", "18", None, None, None) for n in (1, 2)
    ]
    existing = make_records([None, "", "twice", "left alone"] * 5, "20222")
    incoming = make_records(
        [None, "twice"] * 15 + ["", "new"], "??", first_id=len(existing)
    )
    table = get_feature_table(spark, str(tmp_path / "table"))

    for batch_idx, records in enumerate(
        [existing, [], existing[:6] + incoming, incoming]
    ):
        merge_and_count_reads(table, tmp_path / f"{batch_idx}", records, admissions)

    assert_holds_features_of(table, tmp_path / "all", existing + incoming, admissions)
