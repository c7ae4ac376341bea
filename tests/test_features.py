"""Tests that history features match hand-computed values and do not leak future data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, min_by, struct, when

from termwise.columns import OPTIONAL_CATEGORIES, RECORD_KEY, TEST
from termwise.operators.features import (
    FEATURES,
    HISTORY_FEATURES,
    add_features,
    add_history_features,
    add_next_term_features,
    summarize_histories,
)
from termwise.operators.shapes import create_local_table
from termwise.operators.splits import in_set, split_by_term
from termwise.plans.features import model_matrix
from termwise.plans.loading import DataFolder
from termwise.sources.tables import ADMISSIONS, RECORDS
from tests.support import assert_same_rows, read_report, collect_rows

# (term_order, gpa, cpa, registered, completed). One term is skipped; the last is in progress.
TERMS = [
    (20211, 2.0, 2.0, 20, 15),
    (20212, 3.0, 2.5, 22, 22),
    (20221, 1.0, 2.0, 18, 9),
    (20231, 4.0, 2.5, 16, 16),
    (20232, 2.0, 2.4, 20, 0),
    (20241, 0.0, 0.0, 24, 0),
]
EXPECTED_FEATURES = {
    "term_number": [1, 2, 3, 4, 5, 6],
    "prev_gpa": [-1, 2, 3, 1, 4, 2],
    "prev_cpa": [-1, 2, 2.5, 2, 2.5, 2.4],
    "prev_completed": [0, 15, 22, 9, 16, 0],
    "prev_registered": [0, 20, 22, 18, 16, 20],
    "grade_momentum": [0, 0, 0.5, -1, 1.5, -0.4],
    "prev_completion_rate": [0, 0.75, 1, 0.5, 1, 0],
    "first_term_flag": [1, 0, 0, 0, 0, 0],
    "failed_last_term": [0, 1, 0, 1, 0, 1],
    "aggressive_recovery": [0, 1, 0, 0, 0, 1],
    "gpa_trend_slope": [0, 0, 0.999998, -0.5, 0.5, 0.5],
    "gpa_volatility": [0, 0, 0.707107, 1, 1.290994, 1.290994],
    "total_credits_failed": [0, 5, 5, 14, 14, 34],
    "accumulated_fail_ratio": [0, 0.25, 0.119048, 0.233333, 0.184211, 0.354167],
    "credit_velocity": [0, 7.5, 12.333333, 11.5, 12.4, 10.333333],
    "expected_credits": [20, 16.5, 15.857143, 12.266667, 16.315789, 15.5],
    "load_factor": [2e10, 2.933333, 1.459459, 1.391304, 1.612903, 1.935484],
}


@pytest.fixture
def student(spark):
    rows = [("s", 100 - i, None, *term) for i, term in enumerate(TERMS)]
    schema = (
        "student_id string, record_id bigint, admission_id bigint, term_order int, "
        "gpa double, cpa double, registered bigint, completed bigint"
    )
    return create_local_table(spark, rows, schema)


def test_history_features_match_hand_computed_values(student):
    features = add_history_features(student).orderBy("term_order").toPandas()
    assert set(EXPECTED_FEATURES) == set(HISTORY_FEATURES)
    for name, expected in EXPECTED_FEATURES.items():
        assert features[name].tolist() == pytest.approx(
            expected, rel=1e-6, abs=1e-6
        ), name


def test_first_term_capacity_affects_only_first_load_factor(student):
    features_df = add_history_features(student, first_term_capacity=16).orderBy(
        "term_order"
    )
    load_factors = [row.load_factor for row in features_df.collect()]
    assert load_factors == pytest.approx(
        [1.25, *EXPECTED_FEATURES["load_factor"][1:]], rel=1e-6
    )


def test_outcomes_affect_only_later_rows(student):
    is_third_term = col("term_order") == 20221
    outcome_cols = ("gpa", "cpa", "completed")
    modified_df = student.withColumns(
        {name: when(is_third_term, 3).otherwise(col(name)) for name in outcome_cols}
    )
    before, after = (
        add_history_features(df)
        .orderBy("term_order")
        .select(*HISTORY_FEATURES)
        .collect()
        for df in (student, modified_df)
    )
    assert before[:3] == after[:3]
    assert all(old != new for old, new in zip(before[3:], after[3:]))


def test_features_are_independent_of_row_order(spark, awkward_dir):
    panel_df = DataFolder(spark, awkward_dir).panel()
    shuffled_df = panel_df.repartition(5, F.hash(*RECORD_KEY)).sortWithinPartitions(
        desc("gpa")
    )
    assert_same_rows(
        collect_rows(add_features(shuffled_df)),
        collect_rows(add_features(panel_df)),
        tolerance=0,
    )


def test_history_summaries_reproduce_first_registration_features(
    spark, awkward_dir, as_if_large
):
    columns = ["row_id", "admission_id", *FEATURES]
    data = DataFolder(spark, awkward_dir, with_scoring=True)
    test_df = data.roster.featured_sets().where(in_set(TEST))
    first_registrations_df = test_df.groupBy("student_id").agg(
        min_by(struct(*columns), "term_number").alias("row")
    )
    expected = collect_rows(first_registrations_df.select("row.*"))

    histories_df = summarize_histories(split_by_term(data.panel()))
    features_df = add_next_term_features(data.scoring_rows(), histories_df)
    actual = collect_rows(
        features_df.withColumnRenamed("registration_id", "row_id").select(*columns)
    )
    keys = {(row["row_id"], row["admission_id"]) for row in expected}
    assert_same_rows(
        [row for row in actual if (row["row_id"], row["admission_id"]) in keys],
        expected,
    )


def test_matrix_without_registrations_or_optional_categories(
    spark, awkward_dir, tmp_path
):
    data_dir = str(tmp_path / "data")
    RECORDS.read(spark, awkward_dir).write.parquet(RECORDS.path(data_dir))
    admissions_df = ADMISSIONS.read(spark, awkward_dir).drop(*OPTIONAL_CATEGORIES)
    admissions_df.write.parquet(ADMISSIONS.path(data_dir))

    matrix_df = model_matrix(spark, data_dir, str(tmp_path))

    inputs_report = read_report(tmp_path / "model_inputs")
    categorical_features = [
        row["feature"] for row in inputs_report if row["is_category"] == "true"
    ]
    assert categorical_features == ["admit_method_code", "subject_group_code"]
    assert [row["feature"] for row in inputs_report] == matrix_df.columns[-24:]
    assert {row.set_type for row in matrix_df.collect()} == {"TRAIN", "VALID"}
