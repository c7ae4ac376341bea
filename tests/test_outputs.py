"""Tests for job output files and for resuming jobs from them."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from termwise.columns import RECORD_KEY, MissingColumnsError
from termwise.operators.evaluation import model_errors
from termwise.plans import backtests, cleaning, profiling, reports, staging
from termwise.plans.loading import DataFolder
from termwise.plans.sql import load_statement
from termwise.sources.keyed_table import KeyedTable
from tests.awkward_tables import STUDENTS, HOT_STUDENT_ID, make_edge_case_tables
from tests.support import (
    assert_same_rows,
    read_report,
    collect_rows,
    run_sql,
    write_tables,
)


def test_cleaning_overwrites_table_and_reports_dropped_rows(
    spark, small_dir, awkward_dir, tmp_path, caplog
):
    cleaning.clean_records(spark, small_dir, str(tmp_path))
    with caplog.at_level(logging.INFO, "termwise"):
        cleaning.clean_records(spark, awkward_dir, str(tmp_path))
    [counts] = run_sql(load_statement("quality_counts"), awkward_dir)
    assert (
        spark.read.parquet(str(tmp_path / "clean_records")).count() == counts["n_clean"]
    )
    assert (counts["n_unreadable_term"], counts["n_dropped"]) in [
        r.args for r in caplog.records
    ]
    [dropped_counts] = read_report(tmp_path / "cleaning_losses")
    assert dropped_counts == {
        name: str(counts[name]) for name in ("n_unreadable_term", "n_dropped")
    }


def test_feature_stage_resumes_without_raw_tables(
    spark, small_dir, awkward_dir, tmp_path
):
    staging.write_feature_stage(spark, small_dir, str(tmp_path))
    staging.write_cleaned_stage(spark, awkward_dir, str(tmp_path))
    resumed_df = staging.write_feature_stage(
        spark, str(tmp_path / "nowhere"), str(tmp_path)
    )
    assert_same_rows(
        collect_rows(resumed_df), run_sql(load_statement("feature_stage"), awkward_dir)
    )
    scoring_df = spark.read.parquet(str(tmp_path / "feature_stage" / "table=scoring"))
    assert_same_rows(
        collect_rows(scoring_df), collect_rows(resumed_df.filter("set_type = 'TEST'"))
    )


def test_stages_work_without_registrations(spark, tmp_path):
    tables = make_edge_case_tables()
    del tables["registrations"]
    features_df = staging.write_feature_stage(spark, write_tables(tmp_path, **tables))
    assert {row.set_type for row in features_df.collect()} == {"TRAIN"}


def test_high_risk_report_is_sorted_by_completion_ascending(
    spark, awkward_dir, tmp_path
):
    with_zero_df = reports.high_risk_report(
        spark, awkward_dir, str(tmp_path), include_zero=True
    )
    risk_rows = reports.high_risk_report(spark, awkward_dir, str(tmp_path)).collect()
    exported = read_report(tmp_path / "high_risk_terms")
    percentages = [float(row["completion_pct"]) for row in exported]
    assert percentages == sorted(row.completion_pct for row in risk_rows)
    assert sorted(int(row["record_id"]) for row in exported) == sorted(
        r.record_id for r in risk_rows
    )
    assert {row.completed for row in set(with_zero_df.collect()) - set(risk_rows)} == {
        0
    }


def test_overview_report_exports_distributions(spark, awkward_dir, tmp_path):
    overview = reports.overview_report(spark, awkward_dir, str(tmp_path)).first()
    bins = read_report(tmp_path / "histograms")
    for series, n_bins in reports.OVERVIEW_BINS.items():
        assert [int(row["bin"]) for row in bins if row["series"] == series] == list(
            range(n_bins)
        )
    assert (
        sum(int(r["n_values"]) for r in bins if r["series"] == "completed")
        == overview.n_records
    )
    method_summary = read_report(tmp_path / "method_summary")
    assert sum(int(row["n_records"]) for row in method_summary) == overview.n_records


def test_missing_value_report_lists_only_incomplete_columns(
    spark, awkward_dir, tmp_path
):
    profile = profiling.profile_raw_tables(spark, awkward_dir, str(tmp_path)).collect()
    reported = {
        (r["table_name"], r["column_name"])
        for r in read_report(tmp_path / "missing_values")
    }
    assert reported == {
        (row.table_name, row.column_name) for row in profile if row.n_missing
    }
    assert 0 < len(reported) < len(profile)


def test_student_history_returns_requested_students_in_term_order(spark, awkward_dir):
    student_ids = [STUDENTS[6], HOT_STUDENT_ID, "unknown"]
    all_rows = run_sql(f"{load_statement('student_history')} ORDER BY ALL", awkward_dir)
    actual = collect_rows(reports.student_history(spark, awkward_dir, student_ids))
    assert actual == [row for row in all_rows if row["student_id"] in student_ids]


def test_backtests_export_reports(spark, awkward_dir, tmp_path):
    job_args = (spark, awkward_dir, str(tmp_path))
    errors_df = backtests.forecast_errors(*job_args)
    assert len(read_report(tmp_path / "forecast_errors")) == errors_df.count()

    rmse = backtests.forecast_metrics(*job_args).first().rmse
    assert [
        float(row["rmse"]) for row in read_report(tmp_path / "forecast_metrics")
    ] == [rmse]

    backtests.model_leaderboard(*job_args)
    assert [row["model_rank"] for row in read_report(tmp_path / "leaderboard")] == list(
        "12345"
    )

    segments = backtests.segment_metrics(*job_args).orderBy("rmse").collect()
    for dimension in ("admit_method", "major"):
        exported = [
            row["segment"] for row in read_report(tmp_path / f"metrics_by_{dimension}")
        ]
        assert exported == [
            row.segment for row in segments if row.dimension == dimension
        ]


def test_model_errors_requires_model_rate_column(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    with pytest.raises(MissingColumnsError, match="rate_z"):
        model_errors(data.past_forecasts, data.records, data.admissions, "z")


def test_incremental_merges_match_full_recompute(
    spark, awkward_dir, tmp_path, as_if_large
):
    data = DataFolder(spark, awkward_dir)
    table = KeyedTable(spark, str(tmp_path), RECORD_KEY)
    record_id = col("record_id")
    overlapping_filters = [
        record_id > 3_000,
        record_id < 1_000,
        record_id.between(500, 3_500),
    ]
    for batch_filter in overlapping_filters:
        staging.merge_records(
            replace(data.roster, records=data.records.filter(batch_filter)), table
        )
    assert_same_rows(
        collect_rows(table.read()),
        run_sql(load_statement("feature_table"), awkward_dir),
    )


def test_merge_writes_only_changed_rows_and_is_idempotent(spark, tmp_path):
    def merge_batch(name, rows):
        records = [
            (record_id, student_id, term, "3", "3", "10", "5")
            for record_id, student_id, term in rows
        ]
        data_dir = write_tables(
            tmp_path / name, academic_records=records, admissions=[]
        )
        return collect_rows(staging.merge_delivery(spark, data_dir, str(tmp_path)))

    def list_revisions():
        return sorted(
            path.parent for path in Path(tmp_path / "feature_table").glob("*/_SUCCESS")
        )

    merge_batch(
        "first",
        [(1, "x", "20221"), (2, "x", "20222"), (3, "x", "20231"), (4, "y", "20231")],
    )
    merged = merge_batch("correction", [(5, "x", "20222")])
    term_numbers = {row["record_id"]: row["term_number"] for row in merged}
    assert term_numbers == {1: 1, 2: 2, 5: 3, 3: 4, 4: 1}
    assert {
        row.record_id for row in spark.read.parquet(str(list_revisions()[-1])).collect()
    } == {3, 5}

    (list_revisions()[-1] / "_SUCCESS").unlink()
    assert_same_rows(merge_batch("restarted", [(5, "x", "20222")]), merged)
    assert_same_rows(merge_batch("repeated", [(5, "x", "20222")]), merged)
    assert len(list_revisions()) == 2
