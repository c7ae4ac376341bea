"""Tests that compare chunked quantile estimates with exact ranks and Spark's approxQuantile."""

import pytest
from pyspark.sql.functions import col, lit, when

from termwise.columns import TRAIN
from termwise.models import surrogate
from termwise.operators import quantiles
from tests.known_rule import make_synthetic_matrix


def test_quantiles_stay_within_rank_error_and_skip_missing_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_CHUNK_ROWS", 15_000)
    rank = col("id") * 7_919 % 100_000 + 1
    mostly_null = when(rank <= 2, rank).when(rank == 3, float("nan"))
    df = spark.range(100_000, numPartitions=4).select(
        rank, mostly_null, lit(None).cast("int")
    )
    uniform_quantiles, sparse_quantiles, null_quantiles = (
        quantiles.approx_even_quantiles(df, 10, 500)
    )
    assert uniform_quantiles == pytest.approx(
        list(range(5_000, 100_000, 10_000)), abs=100_000 / 500
    )
    assert (sparse_quantiles, null_quantiles) == ([1] * 5 + [2] * 5, [])


def test_neighbourhood_avoids_approx_quantile_for_large_inputs(spark, monkeypatch):
    matrix = make_synthetic_matrix(spark)
    train_df = matrix.subset(TRAIN)
    sketched = surrogate._Neighbourhood.of(train_df, matrix.inputs)
    monkeypatch.setattr(surrogate, "MAX_SKETCHED_ROWS", 1_000)
    monkeypatch.setattr(type(train_df), "approxQuantile", None)
    chunked = surrogate._Neighbourhood.of(train_df, matrix.inputs)
    assert chunked.steps == pytest.approx(sketched.steps, rel=2e-3)
    assert chunked.code_counts == sketched.code_counts
