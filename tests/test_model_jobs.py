"""End-to-end model job tests: holdout accuracy, prediction bounds on edge cases, output files."""

import math
from dataclasses import replace

import numpy as np
import pytest
from termwise.models.settings import ENSEMBLE, MEMBER_C, QUICK
from termwise.models.training import RunOptions
from termwise.plans import forecasting, staging
from termwise.plans.sql import load_statement
from termwise.sources.run_log import RunLog
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    read_report,
    collect_rows,
    run_sql,
    write_tables,
)

TINY_SETTINGS = replace(QUICK, n_trees=3, patience=2)
MAIN_JOBS = (
    forecasting.forecast_credits,
    forecasting.forecast_credits_ensemble,
    forecasting.forecast_credits_tuned,
    forecasting.forecast_credits_weighted,
)
COMPARED_COLUMNS = (
    "set_type",
    "row_id",
    "admission_id",
    "student_id",
    "registered",
    "completed",
)


def rmse(rows, predict):
    return math.sqrt(np.mean([(row["completed"] - predict(row)) ** 2 for row in rows]))


def filter_by_set_type(rows, set_type):
    return [row for row in rows if row["set_type"] == set_type]


def select_compared_columns(rows):
    return [{name: row[name] for name in COMPARED_COLUMNS} for row in rows]


def assert_bounded(rows):
    for row in rows:
        assert 0 <= row["pred_rate"] <= 1
        assert row["pred_completed"] == min(
            row["pred_rate"] * row["registered"], row["registered"]
        )


def assert_beats_baseline(holdout_rows, train_rows):
    mean_rate = np.mean([row["completion_rate"] for row in train_rows])
    baseline_rmse = rmse(holdout_rows, lambda row: mean_rate * row["registered"])
    assert rmse(holdout_rows, lambda row: row["pred_completed"]) <= 0.95 * baseline_rmse


def test_forecast_job_writes_reports_run_log_and_model(spark, awkward_dir, tmp_path):
    options = RunOptions(budget=TINY_SETTINGS)
    rows = collect_rows(
        forecasting.forecast_credits(spark, awkward_dir, str(tmp_path), options)
    )
    assert_bounded(rows)
    run_dir = tmp_path / "member_a"
    test_rows = filter_by_set_type(rows, "TEST")

    valid_rmse = rmse(
        filter_by_set_type(rows, "VALID"), lambda row: row["pred_completed"]
    )
    assert float(read_report(run_dir / "metrics")[0]["rmse"]) == pytest.approx(
        valid_rmse
    )
    assert len(read_report(run_dir / "importances")) == 27
    exported = [
        (r["MA_SO_SV"], float(r["PRED_TC_HOANTHANH"]))
        for r in read_report(run_dir / "forecasts")
    ]
    assert sorted(exported) == sorted(
        (r["student_id"] or "", r["pred_completed"]) for r in test_rows
    )

    [log_entry] = RunLog(spark, str(tmp_path / "run_log")).wide().collect()
    assert (log_entry.rmse, log_entry.param_a_n_trees) == (
        pytest.approx(valid_rmse),
        "3",
    )

    rescored = forecasting.score_registrations(
        spark, awkward_dir, str(run_dir / "model")
    ).collect()
    assert sorted(row.pred_completed for row in rescored) == sorted(
        value for _, value in exported
    )


def test_forecast_job_without_registrations_or_model_saving(spark, tmp_path):
    tables = make_edge_case_tables()
    del tables["registrations"]
    data_dir = write_tables(tmp_path / "data", **tables)
    options = RunOptions([MEMBER_C], save_model=False, budget=TINY_SETTINGS)
    rows = collect_rows(
        forecasting.forecast_credits(spark, data_dir, str(tmp_path), options)
    )
    assert rows and rows == filter_by_set_type(rows, "VALID")
    assert {path.name for path in (tmp_path / "member_c").iterdir()} == {
        "metrics",
        "importances",
    }


def test_rerun_without_registrations_clears_stale_forecasts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **make_edge_case_tables() | {"registrations": []}
    )
    forecasts_dir = tmp_path / "member_a" / "forecasts"
    spark.range(3).write.csv(str(forecasts_dir), header=True)
    forecasting.forecast_credits(
        spark, data_dir, str(tmp_path), RunOptions(budget=TINY_SETTINGS)
    )
    assert read_report(forecasts_dir) == []


def test_ensemble_blends_clipped_rates_with_normalized_weights(spark, awkward_dir):
    members = [replace(member, weight=member.weight * 10) for member in ENSEMBLE]
    rows = collect_rows(
        forecasting.forecast_credits_ensemble(
            spark, awkward_dir, None, members, TINY_SETTINGS
        )
    )
    assert_bounded(rows)
    rates = np.array([[row["rate_a"], row["rate_b"], row["rate_c"]] for row in rows])
    registered = np.array([[row["registered"]] for row in rows])
    assert (
        rates == np.minimum(np.maximum(rates, 0), registered)
    ).all() and registered.min() < 0
    assert len({tuple(member) for member in rates.T}) == 3
    blend = np.clip(rates @ [0.4, 0.3, 0.3], 0, 1)
    assert [row["pred_rate"] for row in rows] == pytest.approx(blend)


def test_tuned_job_refits_best_trial(spark, awkward_dir, tmp_path):
    rows = collect_rows(
        forecasting.forecast_credits_tuned(
            spark, awkward_dir, str(tmp_path), budget=TINY_SETTINGS
        )
    )
    trials = read_report(tmp_path / "member_a_tuned" / "trials")
    best = min(trials, key=lambda trial: float(trial["rmse"]))
    assert read_report(tmp_path / "member_a_tuned" / "best_parameters") == [best]
    reported_best = {(row["best_trial"], row["best_rmse"]) for row in rows}
    assert reported_best == {(int(best["trial"]), float(best["rmse"]))}
    refit_rmse = rmse(
        filter_by_set_type(rows, "VALID"), lambda row: row["pred_completed"]
    )
    assert refit_rmse == pytest.approx(float(best["rmse"]))


def test_weighted_job_handles_unseen_categories(spark, awkward_dir):
    rows = collect_rows(
        forecasting.forecast_credits_weighted(spark, awkward_dir, budget=TINY_SETTINGS)
    )
    matrix = run_sql(load_statement("model_matrix"), awkward_dir)
    assert any(row["major_code"] == -1 for row in matrix)
    assert_bounded(rows)
    expected_weight = sum(
        row["registered"] for row in filter_by_set_type(matrix, "TRAIN")
    )
    assert {row["train_weight"] for row in rows} == {expected_weight}


def test_forecast_from_saved_features_does_not_require_raw_tables(
    spark, medium_dir, tmp_path
):
    saved = collect_rows(staging.write_feature_stage(spark, medium_dir, str(tmp_path)))
    missing_dir = str(tmp_path / "nowhere")
    options = RunOptions(budget=QUICK)
    rows = collect_rows(
        forecasting.forecast_from_saved_features(
            spark, missing_dir, str(tmp_path), options
        )
    )
    assert_same_rows(
        select_compared_columns(filter_by_set_type(rows, "TRAIN")),
        select_compared_columns(filter_by_set_type(saved, "TRAIN")),
    )
    assert len(rows) == len(saved)
    assert_bounded(rows)
    holdout_rows = [row for row in rows if row["held_out"]]
    assert holdout_rows == filter_by_set_type(holdout_rows, "TRAIN")
    assert len(holdout_rows) == pytest.approx(
        0.2 * len(filter_by_set_type(saved, "TRAIN")), rel=0.05
    )
    assert_beats_baseline(holdout_rows, filter_by_set_type(saved, "TRAIN"))


def test_reloaded_model_matches_original_predictions(spark, awkward_dir, tmp_path):
    options = RunOptions(budget=TINY_SETTINGS)
    rows = collect_rows(
        forecasting.score_with_saved_model(spark, awkward_dir, str(tmp_path), options)
    )
    assert len(rows) == len(run_sql(load_statement("clean_scoring_rows"), awkward_dir))
    assert len(rows) == len(read_report(tmp_path / "member_a" / "forecasts"))
    assert_bounded(rows)
    assert all(row["pred_completed"] == row["pred_before_save"] for row in rows)


def test_early_warnings_compare_predicted_and_latest_status(spark, small_dir, tmp_path):
    options = RunOptions(budget=TINY_SETTINGS)
    rows = forecasting.early_warning_list(
        spark, small_dir, str(tmp_path), options
    ).collect()
    latest_statuses = {
        r["student_id"]: r["risk_status"]
        for r in run_sql(load_statement("latest_snapshot"), small_dir)
    }
    scoring_rows = run_sql(load_statement("clean_scoring_rows"), small_dir)
    assert len(rows) == sum(row["registered"] > 0 for row in scoring_rows)
    for row in rows:
        status = (
            "high" if row.pred_pct < 50 else "medium" if row.pred_pct < 75 else "stable"
        )
        assert (row.pred_status, row.last_status) == (
            status,
            latest_statuses.get(row.student_id),
        )
        assert row.newly_at_risk is (row.last_status == "stable" and status != "stable")
    exported = [
        float(row["pred_pct"]) for row in read_report(tmp_path / "early_warnings")
    ]
    assert exported and exported == sorted(
        row.pred_pct for row in rows if row.pred_pct < 75
    )
