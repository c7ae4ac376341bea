"""Test helpers for writing small tables, running reference SQL and comparing results."""

import csv
import inspect
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from termwise.models.training import RunOptions
from termwise.operators.sequences import SKEW_THRESHOLD_SETTING
from termwise.sources.tables import (
    ADMISSIONS,
    EXPERIMENT_RUNS,
    IMPORTED_RUNS,
    PAST_FORECASTS,
    RECORDS,
    REGISTRATIONS,
    SAVED_MODELS,
    SAVED_TREES,
)

# Force skew splitting and shuffle joins on small test data.
LARGE_DATA_CONF = {
    SKEW_THRESHOLD_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

TABLES = {
    table.name: table
    for table in (RECORDS, ADMISSIONS, REGISTRATIONS, PAST_FORECASTS)
    + (EXPERIMENT_RUNS, IMPORTED_RUNS, SAVED_MODELS, SAVED_TREES)
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<name:string,value:double>>": pa.list_(
        pa.struct({"name": pa.string(), "value": pa.float64()})
    ),
    "array<struct<name:string,value:string>>": pa.list_(
        pa.struct({"name": pa.string(), "value": pa.string()})
    ),
    "array<string>": pa.list_(pa.string()),
    SAVED_MODELS.types["codes"]: pa.list_(
        pa.struct(
            {"column_name": pa.string(), "category": pa.string(), "code": pa.int32()}
        )
    ),
    SAVED_TREES.types["nodes"]: pa.list_(
        pa.struct(
            {
                "node": pa.int32(),
                "input": pa.int32(),
                "threshold": pa.float64(),
                "missing_left": pa.bool_(),
                "left_node": pa.int32(),
                "right_node": pa.int32(),
                "value": pa.float64(),
            }
        )
    ),
}


def write_tables(data_dir, **tables):
    """Write lists of tuples as raw tables in ``data_dir`` and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_file(TABLES[name].path(str(data_dir)), TABLES[name], rows)
    return str(data_dir)


def write_file(path, table, rows):
    """Write tuples to a single Parquet file using the raw table's schema."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.types.items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the raw tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        for name, table in TABLES.items():
            if Path(table.path(data_dir)).exists():
                conn.read_parquet(table.path(data_dir)).create_view(name)
        return conn.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def run_jobs(spark, jobs, data_dir, budget=None):
    """Run jobs concurrently to save time, and map each job to a completed future of its rows."""

    def run_job(job):
        budget_kwargs = (
            {"budget": budget, "options": RunOptions(budget=budget)} if budget else {}
        )
        accepted = budget_kwargs.keys() & inspect.signature(job).parameters.keys()
        return collect_rows(
            job(spark, data_dir, **{name: budget_kwargs[name] for name in accepted})
        )

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def read_report(report_dir):
    """Read the rows of a CSV report in part-file order."""
    rows = []
    assert (Path(report_dir) / "_SUCCESS").exists(), f"{report_dir} was not written"
    for part in sorted(Path(report_dir).glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dictionaries contain the same rows, ignoring order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert sorted(actual_row) == sorted(expected_row)
        mismatched = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatched, f"{mismatched} differ:\n{actual_row}\n{expected_row}"


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [
        round(value, 6) for value in values if isinstance(value, float)
    ]


@contextmanager
def session_settings(spark, settings):
    """Temporarily override the shared Spark session's configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_bytes(spark, work):
    """Return the shuffle bytes written by all stages while ``work`` runs."""
    return _measure_counter_delta(spark, "shuffleBytesWritten", work)


def rows_read(spark, work):
    """Return the number of rows read by all file scans while ``work`` runs."""
    return _measure_counter_delta(spark, "recordsRead", work)


def measure_cpu_time(spark, work):
    """Return the CPU time, in nanoseconds, used by all tasks while ``work`` runs."""
    return _measure_counter_delta(spark, "cpuTime", work)


def _measure_counter_delta(spark, counter_name, work):
    metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = metrics.metricRegistry().counter(counter_name)
    before = counter.getCount()
    work()
    return counter.getCount() - before
