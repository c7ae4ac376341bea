"""Tests for quantiles, histograms and density curves on tiny, constant or heavily tied series."""

import numpy as np
import pytest
from pyspark.sql.functions import least, lit, pmod

from termwise.operators.distributions import density_curves, histograms
from termwise.operators.quantiles import box_summary, summarize_counts, count_values
from termwise.operators.residuals import select_error_examples
from termwise.operators.shapes import create_local_table

SERIES = {
    "single": [7.0],
    "constant": [0.1] * 9,
    "pair": [1.0, 2.0],
    "tied": [0.0] * 60 + [-0.0] * 5 + [k / 7 for k in range(40)],
    "on the fences": [-2.0, 1.0, 1.0, 1.0, 3.0, 3.0, 3.0, 6.0, 6.5],
    "far outlier": [k / 100 for k in range(500)] * 40 + [9e8],
}


@pytest.fixture
def counts(spark, as_if_large):
    rows = [
        (name, value) for name, values in SERIES.items() for value in [*values, None]
    ]
    return count_values(
        create_local_table(
            spark, [*rows, ("only nulls", None)], "series string, value double"
        )
    )


def group_by_series(df):
    return {name: group for name, group in df.toPandas().groupby("series")}


def test_quantiles_match_numpy(counts):
    probabilities = {f"p{pct}": pct / 100 for pct in (0, 10, 50, 95, 100)}
    summary = {
        row.series: row for row in summarize_counts(counts, probabilities).collect()
    }
    assert summary.keys() == SERIES.keys()
    for name, values in SERIES.items():
        expected = np.quantile(values, list(probabilities.values()))
        assert [summary[name][column] for column in probabilities] == pytest.approx(
            expected
        )
        assert summary[name].std_population == pytest.approx(
            np.std(values), abs=1e-12, rel=1e-9
        )
    assert summary["single"].std_sample is None


def test_box_plot_value_on_fence_is_not_an_outlier(counts):
    box_stats = {row.series: tuple(row)[1:] for row in box_summary(counts).collect()}
    assert box_stats["on the fences"] == (9, 1, 3, 3, -2, 6, 0, 1)
    assert box_stats["single"] == (1, 7, 7, 7, 7, 7, 0, 0)


def test_histograms_match_numpy(counts):
    binned = group_by_series(
        histograms(counts, dict.fromkeys(SERIES, 4)).orderBy("bin")
    )
    for name, values in SERIES.items():
        expected, edges = np.histogram(values, bins=4)
        assert binned[name]["n_values"].tolist() == expected.tolist()
        np.testing.assert_allclose(binned[name]["bin_start"], edges[:-1])
        np.testing.assert_allclose(
            binned[name]["density"], np.histogram(values, 4, density=True)[0]
        )


def test_density_curves_match_exact_gaussian_kde(counts):
    curves = group_by_series(density_curves(counts, points=50).orderBy("point_no"))
    assert curves.keys() == SERIES.keys() - {"single", "constant"}
    for name, curve in curves.items():
        values = np.array(SERIES[name])
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        distances = (
            np.linspace(values.min(), values.max(), 50)[:, None] - values
        ) / bandwidth
        expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(curve["density"], expected, rtol=1e-6)


@pytest.mark.parametrize("n_rows", [1, 2, 5, 30_000])
def test_select_error_examples_handles_ties(spark, as_if_large, n_rows):
    errors_df = spark.range(n_rows).withColumn(
        "abs_error", least(pmod("id", lit(5)), lit(2)) / 2
    )
    ordered = sorted(errors_df.collect(), key=lambda row: (row.abs_error, row.id))
    worst = max(ordered, key=lambda row: row.abs_error)
    actual = {
        row.case_name: row.id
        for row in select_error_examples(errors_df, ["id"]).collect()
    }
    assert actual == {
        "best": ordered[0].id,
        "median": ordered[n_rows // 2].id,
        "worst": worst.id,
    }
