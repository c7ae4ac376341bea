"""Pipeline steps around model training avoid unnecessary storage, reads and shuffles."""

from collections import Counter

from pyspark.sql.functions import col, when

from termwise.columns import GRADES, LABEL, ROW_KEY
from termwise.operators import sequences
from termwise.operators.shapes import create_local_table
from termwise.plans.loading import DataFolder
from tests.support import final_plan, session_settings, shuffled_bytes


def test_row_level_features_are_recomputed_instead_of_stored(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir, with_scoring=True)
    stored_df = data.stored_features()
    expected_df = data.roster.featured_sets().drop("term")
    assert stored_df.dtypes == expected_df.dtypes
    assert Counter(stored_df.collect()) == Counter(expected_df.collect())
    assert (
        len(spark.read.parquet(*stored_df.inputFiles()).columns)
        == len(expected_df.columns) - 8
    )


def test_stored_matrix_omits_label_and_includes_grades_only_on_request(
    spark, awkward_dir
):
    data = DataFolder(spark, awkward_dir, with_scoring=True)
    stored_df = spark.read.parquet(*data.matrix().featured.inputFiles())
    assert not {*GRADES, LABEL} & set(stored_df.columns)
    columns = ("set_type", *ROW_KEY, *GRADES, LABEL)
    with_grades_df = data.matrix(with_grades=True).featured.select(*columns)
    expected_df = data.roster.featured_sets().select(*columns)
    assert Counter(with_grades_df.collect()) == Counter(expected_df.collect())


def test_skew_detection_shuffle_does_not_scale_with_group_count(spark):
    def measure_shuffle_bytes(n_groups):
        df = spark.range(n_groups, numPartitions=2)
        return shuffled_bytes(spark, lambda: sequences.LongGroups.find(df, ["id"]))

    assert measure_shuffle_bytes(2_000_000) < 1.5 * measure_shuffle_bytes(500_000)


def test_bucket_collisions_do_not_flag_small_groups_as_skewed(spark, monkeypatch):
    monkeypatch.setattr(sequences, "_BUCKETS", 4)
    df = spark.range(1_000).select(when(col("id") >= 100, col("id")).alias("owner"))
    with session_settings(spark, {sequences.SKEW_THRESHOLD_SETTING: "50"}):
        skewed_groups = sequences.LongGroups.find(df, ["owner"])
    assert (df.filter(skewed_groups.rows).count(), skewed_groups.n_other_rows) == (
        100,
        900,
    )


def test_next_row_lookback_matches_window_result_without_sorting(spark):
    group_sizes = {None: 9, "a": 1, "b": 2, "c": 3, "d": 4, "e": 5}
    rows = [
        (owner, n, n > size, None if n % 3 == 1 else n * 1.5, n)
        for owner, size in group_sizes.items()
        for n in range(1, size + 2)
    ]
    df = create_local_table(
        spark, rows, "owner string, n long, is_next boolean, x double, y long"
    )
    spec = sequences.LookbackSpec(lags={"x": 4, "y": 1}, totals=["x", "y"])
    expected_df = sequences.with_lookback(df, ["owner"], ["n"], spec).filter("is_next")
    actual_df = sequences.next_row_lookback(
        df.filter("NOT is_next"), ["owner"], "n", spec
    )
    assert Counter(actual_df.collect()) == Counter(
        expected_df.select("owner", *spec.columns).collect()
    )
    assert "Sort" not in final_plan(actual_df)
