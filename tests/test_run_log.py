from datetime import datetime

import pytest

from termwise.plans.staging import import_runs
from termwise.sources.reports import OutputFolder
from termwise.sources.run_log import RunLog
from termwise.sources.tables import EXPERIMENT_RUNS
from tests.support import read_report, session_settings


@pytest.fixture
def log(spark, awkward_dir, tmp_path):
    run_log = RunLog(spark, str(tmp_path / "log"))
    run_log.append(EXPERIMENT_RUNS.read(spark, awkward_dir))
    return run_log


def test_long_format_keeps_duplicate_runs_and_last_value_per_field(spark, log):
    # The first run's timestamp falls in this time zone's daylight saving time gap.
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        rows = log.long().collect()
    basic_run = ("plain", "2024-03-10 02:30:00")
    edge_case_run = ("odd names", "2025-03-01 14:05:09")
    expected = [
        *[(*basic_run, "RMSE", 3.0, None), (*basic_run, "param_depth", None, "6")] * 2,
        ("no lists", "2024-12-31 23:59:59", None, None, None),
        ("no values", "2025-01-01 00:00:00", None, None, None),
        (*edge_case_run, "RMSE", 4.0, None),
        (*edge_case_run, "rmse", 2.0, None),
        (*edge_case_run, "", 6.0, None),
        (*edge_case_run, "val.m\u00e6 `x`", 0.5, None),
        (*edge_case_run, "param_note", None, 'two\nlines, "quoted"'),
        (*edge_case_run, "param_", None, ""),
        ("clashes", "2025-04-01 00:00:00", "param_depth", 1.0, None),
        ("clashes", "2025-04-01 00:00:00", "experiment", 2.0, None),
        ("no metrics", "2025-05-01 00:00:00", "param_depth", None, "4"),
        ("empty lists", "2025-06-01 00:00:00", None, None, None),
    ]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_wide_format_has_one_column_per_field(log):
    wide_df = log.wide()
    rows = {row.experiment: row for row in wide_df.collect()}
    assert wide_df.count() == 8 and len(set(wide_df.columns)) == len(wide_df.columns)
    assert wide_df.filter("rmse = 2").select("RMSE").collect() == [(4.0,)]
    assert (rows["plain"]["param_depth"], rows["plain"]["rmse"]) == ("6", None)
    # This run's metrics are named 'experiment' and 'param_depth', so they share those columns.
    assert rows["2.0"]["param_depth"] == "1.0"


def test_append_adds_columns_without_rewriting_existing_files(log, tmp_path):
    original_files = {
        path: path.read_bytes() for path in (tmp_path / "log").rglob("*.parquet")
    }
    original_columns = log.wide().columns
    log.record(
        "later", datetime(2026, 1, 2, 3, 4, 5), {"R2": 0.5}, {"seed": 42, "limit": None}
    )
    new_run = log.wide().filter("experiment = 'later'").first()
    assert (new_run.timestamp, new_run.R2, new_run.param_seed) == (
        "2026-01-02 03:04:05",
        0.5,
        "42",
    )
    assert new_run.param_limit is None and new_run.RMSE is None
    assert list(new_run.asDict()) == [
        *original_columns,
        "R2",
        "param_limit",
        "param_seed",
    ]
    assert (
        original_files
        and {path: path.read_bytes() for path in original_files} == original_files
    )


@pytest.mark.parametrize("name", ["absent", "."])
def test_missing_or_empty_log_has_no_entries(spark, tmp_path, name):
    empty_log = RunLog(spark, str(tmp_path / name))
    assert empty_log.long().isEmpty() and empty_log.wide().isEmpty()


def test_wide_export_supports_thousands_of_fields(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    metrics = {f"m{n}": n / 2 for n in range(2_001)}
    log.record("many", datetime(2026, 1, 1), metrics, {})
    log.export_wide(OutputFolder(spark, str(tmp_path)))
    [row] = read_report(tmp_path / "run_log_wide")
    assert {name: float(row[name]) for name in metrics} == metrics


def test_import_runs_appends_to_log_and_exports_wide_format(
    spark, awkward_dir, tmp_path
):
    initial_count = import_runs(spark, awkward_dir, str(tmp_path)).count()
    assert import_runs(spark, awkward_dir, str(tmp_path)).count() == 2 * initial_count
    edge_case_rows = [
        row for row in read_report(tmp_path / "run_log_wide") if row["rmse"]
    ]
    assert {(row["RMSE"], row["param_note"]) for row in edge_case_rows} == {
        ("4.0", 'two\nlines, "quoted"')
    }
