"""Tests that range partitioning skewed groups preserves row numbers, lags and running totals."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    lit,
    spark_partition_id,
    when,
)

from termwise.operators import sequences
from termwise.operators.sequences import (
    SKEW_THRESHOLD_SETTING,
    POSITION,
    LookbackSpec,
    lag_name,
    with_lookback,
    rank_rows,
    total_name,
)
from termwise.operators.shapes import create_local_table
from tests.support import assert_same_rows, collect_rows, session_settings

LAG_DEPTH = 5
LOOKBACK_SPEC = LookbackSpec(lags={"amount": LAG_DEPTH}, totals=["amount"])


def make_ledger_rows():
    rng = random.Random(3)
    owners = (
        ["shared"] * 40 + [None] * 15 + [""] * 9 + ["pair"] * 2 + list("abcdefg") * 3
    )
    steps = rng.sample(range(1_000), len(owners))
    return [
        (owner, step, rng.choice([None, -2, 1, 5, 30]))
        for owner, step in zip(owners, steps)
    ]


def compute_expected_lookback(rows):
    expected = []
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1]))
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        prior_amounts = []
        for owner, step, amount in group:
            lag_values = prior_amounts[::-1] + [None] * LAG_DEPTH
            expected.append(
                {
                    "owner": owner,
                    "step": step,
                    "amount": amount,
                    POSITION: len(prior_amounts) + 1,
                }
                | {lag_name("amount", k + 1): lag_values[k] for k in range(LAG_DEPTH)}
                | {total_name("amount"): sum(filter(None, prior_amounts))}
            )
            prior_amounts.append(amount)
    return expected


def check_ledger(spark, long_group_rows, n_runs):
    rows = make_ledger_rows()
    settings = {
        SKEW_THRESHOLD_SETTING: long_group_rows,
        "spark.sql.shuffle.partitions": n_runs,
    }
    with session_settings(spark, settings):
        ledger_df = create_local_table(
            spark, rows, "owner string, step int, amount bigint"
        )
        result = collect_rows(
            with_lookback(ledger_df, ["owner"], ["step"], LOOKBACK_SPEC)
        )
    assert_same_rows(result, compute_expected_lookback(rows))


@pytest.mark.parametrize(
    ("long_group_rows", "n_runs"),
    [
        pytest.param(1_000, 8, id="no long group"),
        pytest.param(8, 1, id="all long groups in one run"),
        pytest.param(8, 3, id="runs that hold the ends of two groups"),
        pytest.param(8, 40, id="runs shorter than the lags"),
        pytest.param(0, 5, id="every group long"),
    ],
)
def test_lookback_matches_python_reference(spark, long_group_rows, n_runs):
    check_ledger(spark, long_group_rows, n_runs)


def test_lookback_when_skewed_group_count_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(sequences, "MAX_LISTED_GROUPS", 1)
    check_ledger(spark, long_group_rows=2, n_runs=6)


def test_skewed_group_is_split_across_partitions_by_default(spark):
    is_hot_key = col("id") < 80_000
    df = spark.range(240_000).withColumn("owner", when(~is_hot_key, col("id")))
    numbered_df = with_lookback(df, ["owner"], ["id"], LookbackSpec())
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col(POSITION) > 1)
    )
    assert max(n_hot_rows for _, n_hot_rows in partition_counts_df.collect()) < 25_000
    expected = when(is_hot_key, col("id") + 1).otherwise(1)
    assert numbered_df.filter(col(POSITION) != expected).isEmpty()


def test_ranks_follow_descending_order_across_partitions(spark, as_if_large):
    scores_df = spark.range(200).withColumn("score", floor(col("id") / 7))
    ranked = (
        rank_rows(scores_df, [desc("score"), "id"], "rank").orderBy("rank").collect()
    )
    assert [row.rank for row in ranked] == list(range(1, 201))
    assert [row.id for row in ranked] == sorted(
        range(200), key=lambda n: (-(n // 7), n)
    )


def test_range_partition_count_depends_on_cores_and_rows_not_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sequences, "MIN_LONG_GROUP_ROWS", 10)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(1_000 * n_cores).withColumn("owner", lit("shared"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 25 * n_cores}):
        assert sequences.LongGroups.find(df, ["owner"]).n_runs == 4 * n_cores
        monkeypatch.setattr(sequences, "TASK_ROWS", 100)
        assert sequences.LongGroups.find(df, ["owner"]).n_runs == 10 * n_cores
