"""Tests for the shared checkpoint directory and KeyedTable upserts."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, length, lit, raise_error, sha2

from termwise.operators import joins
from termwise.operators.shapes import create_local_table
from termwise.sources import keyed_table
from termwise.sources.keyed_table import KeyedTable
from termwise.workspace import materialize, shared_folder, working_tables
from tests.support import shuffled_bytes


def make_stub_session(master, conf):
    """Create a minimal SparkSession stub that records the checkpoint directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        shared_folder(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", {}))


def test_local_mode_reuses_one_temp_dir():
    session = make_stub_session("local[2]", {})
    assert shared_folder(session) == shared_folder(session)
    assert Path(shared_folder(session)).is_dir()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        shared_folder(spark).removeprefix("file:") in uri
        for uri in materialized_df.inputFiles()
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), ["key"])


def upsert(table, updates):
    table.upsert(
        create_local_table(table.spark, updates.items(), "key string, value int")
    )


def read_table_as_dict(table):
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_upsert_keeps_latest_row_per_key(table):
    assert not table.exists()
    expected = {}
    for updates in [
        {"a": 1, "b": 1, None: 1},
        {"b": 2, "c": 2},
        {},
        {"b": None, None: 3},
    ]:
        upsert(table, updates)
        expected |= updates
        assert read_table_as_dict(table) == expected


def test_read_before_first_write_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_changes_are_compacted_into_full_snapshot(table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 2)
    for i in range(3):
        upsert(table, {"counter": i, f"key {i}": i})
    assert read_table_as_dict(table) == {
        "counter": 2,
        "key 0": 0,
        "key 1": 1,
        "key 2": 2,
    }
    assert len(table.superseded_paths()) == 3
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) == 1


def test_small_changes_are_compacted_without_rewriting_large_snapshot(
    table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 2)
    expected = {f"key {i}": 0 for i in range(100)}
    upsert(table, expected)
    [snapshot_dir] = Path(table.folder).iterdir()
    for i in range(1, 4):
        expected |= (updates := {"key 0": i, f"key {i}": i})
        upsert(table, updates)
    assert read_table_as_dict(table) == expected
    assert list(Path(table.folder).glob("*-full")) == [snapshot_dir]
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) == 2


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as store:
        stored_df = store(spark.range(10).repartition(2))
        files = [Path(urlparse(uri).path) for uri in stored_df.inputFiles()]
        assert stored_df.count() == 10 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_failed_write_leaves_table_unchanged(spark, table):
    upsert(table, {"a": 1})
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("value", raise_error("lost").cast("int")))
    assert read_table_as_dict(table) == {"a": 1}


def test_read_ignores_uncommitted_files(table):
    upsert(table, {"a": 1})
    upsert(table, {"a": 2})
    max(Path(table.folder).glob("*/_SUCCESS")).unlink()
    assert read_table_as_dict(table) == {"a": 1}
    upsert(table, {"b": 3})
    assert read_table_as_dict(table) == {"a": 1, "b": 3}


def test_changes_above_broadcast_threshold_do_not_shuffle_unchanged_rows(
    spark, table, as_if_large
):
    n_changes = joins.MAX_BROADCAST_BYTES // 16 + 1
    payload = concat(*(sha2(concat_ws("-", "key", lit(i)), 512) for i in range(16)))
    table.replace(spark.range(-5_000, 10).toDF("key").withColumn("value", payload))
    table.upsert(spark.range(n_changes).toDF("key").withColumn("value", lit("new")))
    length_counts_df = table.read().groupBy(length("value")).count()
    key_only_bytes = shuffled_bytes(spark, table.read().agg(F.sum("key")).collect)
    assert shuffled_bytes(spark, length_counts_df.collect) < key_only_bytes + 2_000_000
    assert dict(length_counts_df.collect()) == {2_048: 5_000, 3: n_changes}


def test_upsert_matches_null_key_without_broadcast(table, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    upsert(table, {"a": 1, "b": 1, None: 1})
    upsert(table, {"b": 2, "c": 2, None: 2})
    assert read_table_as_dict(table) == {"a": 1, "b": 2, "c": 2, None: 2}
