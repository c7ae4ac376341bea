"""Test prefiltering stored tables by batch keys: results, data skipping and temp table cleanup."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5

from termwise import workspace
from termwise.operators import joins
from termwise.operators.joins import build_key_prefilter
from termwise.operators.shapes import create_local_table
from termwise.plans.loading import DataFolder
from termwise.plans.staging import get_feature_table, merge_records
from termwise.sources.keyed_table import KeyedTable
from termwise.sources.tables import RECORDS
from termwise.streaming.records import upsert_standings
from tests.support import rows_read

STORED = [None, "", "a", "b", "c", "d", "e"]


def keys(spark, values):
    return create_local_table(spark, [(value,) for value in values], "key string")


def kept(spark, batch, **limits):
    prefilter = build_key_prefilter(keys(spark, batch), "key", **limits)
    return {row.key for row in prefilter(keys(spark, STORED)).collect()}


@pytest.mark.parametrize("max_listed", [0, 500], ids=["broadcast", "listed"])
@pytest.mark.parametrize("batch", [[], [None], ["b", "d", "d", "x"], ["", None, "e"]])
def test_prefilter_keeps_only_batch_keys(spark, monkeypatch, max_listed, batch):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", max_listed)
    assert kept(spark, batch) == set(batch) & set(STORED)


def test_keys_too_large_to_broadcast_fall_back_to_range_filter(spark):
    assert kept(spark, ["b", "d"], max_bytes=1) == {"b", "c", "d"}
    assert kept(spark, ["d", None], max_bytes=1) == {"d", None}
    assert kept(spark, [None], max_bytes=1) == {None}


def test_small_key_set_reads_only_matching_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], looked_up_by=["key"])
    # Hash the keys so that every file spans nearly the whole key range.
    df = spark.range(0, 40_000, 1, 40).withColumn("key", md5(col("id").cast("string")))
    table.replace(df)
    filtered_df = table.read(
        build_key_prefilter(df.filter(col("id").between(980, 1_019)), "key")
    )
    assert 40 <= rows_read(spark, filtered_df.collect) <= 2_000
    assert sorted(row.id for row in filtered_df.collect()) == list(range(980, 1_020))


def test_non_overlapping_key_range_reads_no_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(10_000))
    filtered_df = table.read(
        build_key_prefilter(spark.range(10_000, 20_000), "id", max_bytes=1)
    )
    assert rows_read(spark, filtered_df.collect) == 0


def test_batches_clean_up_temp_tables(spark, small_dir, tmp_path, monkeypatch):
    data = DataFolder(spark, small_dir)
    standings = KeyedTable(spark, str(tmp_path / "standings"), ["student_id"])
    features = get_feature_table(spark, str(tmp_path / "features"))
    upsert_standings(data.records, data.admissions, standings)
    merge_records(data.roster, features)
    student_id = features.read().agg(F.max("student_id")).first()[0]
    batch = create_local_table(
        spark, [(-1, student_id, "20301", "3", "3", "10", "5")], RECORDS.schema
    )

    # Use an isolated directory, since other sessions may write to the configured one concurrently.
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "shared"))
    upsert_standings(batch, data.admissions, standings)
    merge_records(replace(data.roster, records=batch), features)
    assert list((tmp_path / "shared" / "termwise").iterdir()) == []
    for table in (standings, features):
        assert not table.read().filter(col("record_id") == -1).isEmpty()
