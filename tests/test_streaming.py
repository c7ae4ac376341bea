"""Final streaming output matches batch, regardless of arrival order, batch size or restarts."""

import random
from functools import partial

from termwise.models.settings import Budget
from termwise.models.training import RunOptions
from termwise.plans.forecasting import score_registrations
from termwise.plans.sql import load_statement
from termwise.sources.tables import RECORDS, REGISTRATIONS
from termwise.streaming import jobs, records
from termwise.streaming.arrivals import Inbox, StreamTarget
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    session_settings,
    write_file,
)


def run_stream_with_restart(base_dir, table, job):
    """Stream randomly ordered rows in three files, simulating a crash and restart after two."""
    rows = make_edge_case_tables()[table.name]
    random.Random(1).shuffle(rows)
    (base_dir / "inbox").mkdir()

    def write_files_and_run(*file_indices):
        for i in file_indices:
            write_file(base_dir / "inbox" / f"{i}.parquet", table, rows[i::3])
        return job(Inbox(str(base_dir / "inbox"), files_per_batch=1), str(base_dir))

    write_files_and_run(0, 1)
    delete_checkpoint_commit(base_dir, batch_id=1)
    return collect_rows(write_files_and_run(2))


def delete_checkpoint_commit(base_dir, batch_id):
    """Delete a batch's commit log entry to simulate a crash just after its output was written."""
    [commits_dir] = base_dir.glob("*/checkpoint/commits")
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (commits_dir / name).unlink()


def test_clean_records_matches_batch(spark, awkward_dir, tmp_path):
    rows = run_stream_with_restart(
        tmp_path, RECORDS, partial(jobs.stream_clean_records, spark, awkward_dir)
    )
    assert_same_rows(rows, run_sql(load_statement("clean_records"), awkward_dir))


def test_term_trend_matches_batch(spark, awkward_dir, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        rows = run_stream_with_restart(
            tmp_path, RECORDS, partial(jobs.stream_term_trend, spark)
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    state_store_dirs = list(tmp_path.glob("*/checkpoint/state/0/[0-9]*"))
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism
    assert_same_rows(rows, run_sql(load_statement("term_trend"), awkward_dir))


def test_latest_snapshot_matches_batch(spark, awkward_dir, tmp_path):
    rows = run_stream_with_restart(
        tmp_path, RECORDS, partial(jobs.stream_latest_snapshot, spark, awkward_dir)
    )
    assert_same_rows(rows, run_sql(load_statement("latest_snapshot"), awkward_dir))


def test_forecast_metrics_matches_batch(spark, awkward_dir, tmp_path):
    rows = run_stream_with_restart(
        tmp_path, RECORDS, partial(jobs.stream_forecast_metrics, spark, awkward_dir)
    )
    assert_same_rows(
        rows, run_sql(load_statement("forecast_metrics_by_term"), awkward_dir)
    )


def test_running_stream_publishes_after_each_micro_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = StreamTarget(str(tmp_path / "stream"), "100 milliseconds")
    input_dir.mkdir()
    query = records.start_term_trend(Inbox(str(input_dir)).read(spark, RECORDS), target)
    try:
        for i, (gpa, expected_mean) in enumerate([("2", 2.0), ("4", 3.0)]):
            record = (i, "s", "HK1 2023-2024", gpa, gpa, "10", "10")
            write_file(tmp_path / "arriving", RECORDS, [record])
            (tmp_path / "arriving").rename(input_dir / f"{i}.parquet")
            query.processAllAvailable()
            [published] = records.read_term_trend(spark, target).collect()
            assert published.mean_gpa == expected_mean
    finally:
        query.stop()


def test_scoring_matches_batch_for_first_registrations(spark, awkward_dir, tmp_path):
    def get_key(row):
        return row["registration_id"], row["admission_id"] or 0

    options = RunOptions(budget=Budget(n_trees=2, learning_rate=0.5))
    job = partial(jobs.stream_score_registrations, spark, awkward_dir, options=options)
    stream_rows = run_stream_with_restart(tmp_path, REGISTRATIONS, job)
    model_dir = str(tmp_path / "scoring_stream" / "model")
    batch_rows = collect_rows(score_registrations(spark, awkward_dir, model_dir))
    assert sorted(map(get_key, stream_rows)) == sorted(map(get_key, batch_rows))

    forecasts = {get_key(row): row["pred_completed"] for row in stream_rows}
    first_by_student = {
        row["student_id"]: row for row in sorted(batch_rows, key=get_key, reverse=True)
    }
    assert all(
        forecasts[get_key(row)] == row["pred_completed"]
        for row in first_by_student.values()
    )

    distinct_rows = {tuple(row.values())[1:] for row in stream_rows}
    assert (
        len(distinct_rows)
        == len({values[:3] for values in distinct_rows})
        < len(stream_rows)
    )
