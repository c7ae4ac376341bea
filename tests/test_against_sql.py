"""Test that every job expressible in SQL returns the same rows as its reference query."""

import pytest

from termwise.plans import (
    backtests,
    cleaning,
    features,
    forecasting,
    profiling,
    reports,
    staging,
)
from termwise.plans.sql import load_statement
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_jobs,
    run_sql,
    session_settings,
)

STATEMENTS = {
    "typed_records": cleaning.typed_records,
    "term_keys": cleaning.term_keys,
    "quality_counts": cleaning.quality_counts,
    "clean_records": cleaning.clean_records,
    "clean_scoring_rows": cleaning.clean_scoring_rows,
    "terms_since_admission": cleaning.terms_since_admission,
    "temporal_split": cleaning.temporal_split,
    "cleaned_stage": staging.write_cleaned_stage,
    "feature_stage": staging.write_feature_stage,
    "feature_table": features.feature_table,
    "lag_features": features.lag_features,
    "gpa_trend_features": features.gpa_trend_features,
    "credit_history_features": features.credit_history_features,
    "expected_credits_next_term": features.expected_credits_next_term,
    "category_codes": features.category_codes,
    "encoded_scoring_rows": features.encode_with_saved_codes,
    "model_matrix": features.model_matrix,
    "feature_label_correlation": features.feature_label_correlation,
    "raw_table_profile": profiling.profile_raw_tables,
    "missing_value_report": profiling.missing_value_report,
    "describe_numeric": profiling.describe_numeric,
    "completion_center": profiling.completion_center,
    "numeric_histograms": profiling.numeric_histograms,
    "exam_score_density": profiling.exam_score_density,
    "grade_histogram": profiling.grade_histogram,
    "density_curves": profiling.density_curves,
    "box_summary": profiling.box_summary,
    "box_outliers": profiling.box_outliers,
    "pair_density": profiling.pair_density,
    "correlation_matrix": profiling.correlation_matrix,
    "covariance_matrix": profiling.covariance_matrix,
    "standardized_records": profiling.standardized_records,
    "admission_value_counts": reports.admission_value_counts,
    "cohort_mix": reports.cohort_mix,
    "subject_group_ranking": reports.subject_group_ranking,
    "overview": reports.overview_report,
    "cleaned_histograms": reports.cleaned_histograms,
    "method_summary": reports.method_summary,
    "segment_summary": reports.segment_summary,
    "term_trend": reports.term_trend,
    "cohort_progress": reports.cohort_progress,
    "ordered_preview": reports.ordered_preview,
    "latest_snapshot": reports.latest_snapshot,
    "student_history": reports.student_history,
    "completion_bands": reports.completion_bands,
    "risk_distribution": reports.risk_distribution,
    "risk_crosstab": reports.risk_crosstab,
    "high_risk_terms": reports.high_risk_report,
    "risk_transitions": reports.risk_transitions,
    "recovery_outcomes": reports.recovery_outcomes,
    "forecast_errors": backtests.forecast_errors,
    "forecast_metrics": backtests.forecast_metrics,
    "segment_metrics": backtests.segment_metrics,
    "group_error_box": backtests.group_error_box,
    "residual_profile": backtests.residual_profile,
    "residual_histogram": backtests.residual_histogram,
    "forecast_actual_density": backtests.forecast_actual_density,
    "forecast_profile": backtests.forecast_profile,
    "error_exemplars": backtests.error_exemplars,
    "blend_forecasts": backtests.blend_forecasts,
    "model_leaderboard": backtests.model_leaderboard,
    "baseline_backtest": backtests.baseline_backtest,
    "scored_registrations": forecasting.score_registrations,
    "wide_log_cells": staging.experiment_log_wide,
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def outcome(request, spark):
    """Return a data directory and all job results. ``awkward_dir`` uses large-data code paths."""
    data_dir = request.getfixturevalue(request.param)
    with session_settings(
        spark, LARGE_DATA_CONF if request.param == "awkward_dir" else {}
    ):
        return data_dir, run_jobs(spark, STATEMENTS.values(), data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(outcome, name):
    data_dir, results = outcome
    assert_same_rows(
        results[STATEMENTS[name]].result(), run_sql(load_statement(name), data_dir)
    )
