"""Tests that compare randomized, approximate and PCA jobs with brute-force results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from termwise.columns import RECORD_KEY
from termwise.operators import cohorts
from termwise.operators.correlation import Moments, principal_components
from termwise.operators.splits import random_set_type
from termwise.plans import backtests, cleaning, profiling, reports
from termwise.plans.loading import DataFolder
from termwise.plans.sql import load_statement
from tests.support import collect_rows, run_sql


def assert_rank_within_bound(estimate, pct, values):
    values, fraction = np.array(values), pct / 100
    assert (values < estimate - 1e-9).sum() <= (fraction + 0.001) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (fraction - 0.001) * len(values) - 1


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_random_split_holds_out_20_percent_of_each_term(spark, data_dir):
    rows = collect_rows(cleaning.random_split(spark, data_dir))
    term_counts = Counter(row["term_order"] for row in rows)
    valid_counts = Counter(
        row["term_order"] for row in rows if row["set_type"] == "VALID"
    )
    assert len(rows) == len(run_sql(load_statement("clean_records"), data_dir))
    for n, n_valid in [
        (len(rows), valid_counts.total()),
        *((term_counts[term], valid_counts[term]) for term in term_counts),
    ]:
        assert abs(n_valid - 0.2 * n) <= 1 + 2 * math.sqrt(n)


def test_random_split_depends_on_seed_not_partitioning(spark, awkward_dir):
    def split(df, seed):
        return set(
            df.select(*RECORD_KEY, random_set_type(RECORD_KEY, seed=seed)).collect()
        )

    panel_df = DataFolder(spark, awkward_dir).panel()
    assert (
        split(panel_df, 42) == split(panel_df.repartition(7), 42) != split(panel_df, 43)
    )


def test_approximate_quartiles(spark, data_dir):
    series = defaultdict(list)
    for row in run_sql(load_statement("raw_series"), data_dir):
        series[row["series"]].append(row["value"])
    estimates = profiling.approx_numeric_quartiles(spark, data_dir).collect()
    assert len(estimates) == 7 * 3
    for row in estimates:
        assert row.n_values == len(series[row.column_name])
        assert_rank_within_bound(row.estimate, row.pct, series[row.column_name])


def test_approximate_error_percentiles(spark, data_dir):
    blends = run_sql(load_statement("blend_forecasts"), data_dir)
    estimates = backtests.approx_error_percentiles(spark, data_dir).collect()
    assert len(estimates) == 5 * 7
    for row in estimates:
        column = row.model if row.model.endswith("blend") else f"credits_{row.model}"
        errors = [abs(blend["completed"] - blend[column]) for blend in blends]
        assert row.n_rows == len(errors)
        assert_rank_within_bound(row.estimate, row.pct, errors)


def test_approximate_student_counts(spark, data_dir):
    ids_by_segment = defaultdict(list)
    for row in run_sql(load_statement("feature_table"), data_dir):
        for dimension in ("all", "term_order", "admit_method"):
            ids_by_segment[dimension, str(row.get(dimension, "all"))].append(
                row["student_id"]
            )
    estimates = reports.approx_student_counts(spark, data_dir).collect()
    assert sorted((row.dimension, row.segment) for row in estimates) == sorted(
        ids_by_segment
    )
    for row in estimates:
        ids = ids_by_segment[row.dimension, row.segment]
        assert row.n_records == len(ids)
        assert row.n_students == pytest.approx(len(set(ids) - {None}), rel=0.05, abs=2)


def test_approximate_student_counts_ignore_duplicates_beyond_sketch_capacity(spark):
    panel_df = spark.range(200_000).select(
        col("id").cast("string").alias("student_id"),
        lit(20231).alias("term_order"),
        lit("1").alias("admit_method"),
    )
    estimates = {
        row.n_students
        for df in (panel_df.coalesce(1), panel_df.union(panel_df).repartition(5))
        for row in cohorts.approx_student_counts(df).collect()
    }
    assert list(estimates) == [pytest.approx(200_000, rel=0.05)]


def test_approximate_student_counts_are_zero_for_empty_panel(spark, empty_dir):
    assert reports.approx_student_counts(spark, empty_dir).collect() == [
        ("all", "all", 0, 0)
    ]


def test_pca_matches_numpy_svd(spark, data_dir):
    rows = run_sql(f"{load_statement('standardized_records')} ORDER BY ALL", data_dir)
    z = np.array(
        [[row[f"z_{name}"] for name in profiling.JOINT_MEASURES] for row in rows]
    )
    _, singular_values, loadings = np.linalg.svd(z, full_matrices=False)
    loadings *= np.sign([[max(vector, key=abs)] for vector in loadings])
    ratios = singular_values**2 / np.sum(singular_values**2)
    n_retained = np.argmax(ratios.cumsum() > 0.9) + 1

    components = (
        profiling.principal_components(spark, data_dir).orderBy("component").toPandas()
    )
    np.testing.assert_allclose(components["variance_ratio"], ratios, atol=1e-9)
    np.testing.assert_allclose(
        components["cumulative_ratio"], ratios.cumsum(), atol=1e-9
    )
    np.testing.assert_allclose(components.filter(like="loading_"), loadings, atol=1e-7)
    assert components["kept"].tolist() == [k < n_retained for k in range(6)]

    scores = (
        profiling.principal_component_scores(spark, data_dir)
        .orderBy(*RECORD_KEY)
        .toPandas()
    )
    scores = scores.filter(like="pc").to_numpy(float)
    np.testing.assert_allclose(
        scores[:, :n_retained], z @ loadings[:n_retained].T, atol=1e-6
    )
    assert np.isnan(scores[:, n_retained:]).all()


def test_pca_ignores_constant_column_and_breaks_sign_ties_by_first_column(spark):
    df = spark.range(0, 99, numPartitions=7).select(
        col("id") / 7, -col("id") / 3, lit(0.1)
    )
    moments = Moments.of(df.toDF("up", "down", "flat"), ["up", "down", "flat"])
    first, *others = principal_components(moments)
    assert first.loadings == pytest.approx([math.sqrt(0.5), -math.sqrt(0.5), 0])
    assert first.variance_ratio == pytest.approx(1)
    assert first.kept and not any(component.kept for component in others)


@pytest.mark.parametrize(
    "job",
    [
        cleaning.random_split,
        profiling.approx_numeric_quartiles,
        profiling.principal_components,
        profiling.principal_component_scores,
        backtests.approx_error_percentiles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
