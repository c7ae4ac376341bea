"""A persistent log of training runs, with schema evolution for new metrics and parameters."""

import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    get,
    inline,
    inline_outer,
    isnan,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    nanvl,
    nullif,
    sort_array,
    split_part,
    struct,
    substring_index,
    transform,
    transform_keys,
    transform_values,
    when,
)

from termwise.operators.shapes import create_local_table
from termwise.sources.reports import OutputFolder
from termwise.sources.tables import EXPERIMENT_RUNS
from termwise.workspace import exists, list_names

RUN_LOG = "run_log"
PARAM_PREFIX = "param_"
WIDE_REPORT = "run_log_wide"
# Maps the leading headers of the wide format to their source columns in a log entry.
FIXED_FIELDS = {"timestamp": "logged_at", "experiment": "experiment"}

_ENTRY_SCHEMA = (
    "experiment string, logged_at timestamp_ntz, "
    "metrics map<string, double>, params map<string, string>"
)


@dataclass(frozen=True)
class RunLog:
    """An append-only directory of log entries.

    Metrics and parameters are stored in map columns, so new names never require rewriting files.
    Each append writes to its own subdirectory, so runs can log concurrently.
    """

    spark: SparkSession
    folder: str

    def append(self, runs: DataFrame) -> None:
        """Append one entry per row of a DataFrame with the ``EXPERIMENT_RUNS`` schema."""
        array_columns = ("metrics", "params")
        entries = (
            runs.select("experiment", "logged_at", *array_columns)
            .withColumns({name: _sort_by_name(col(name)) for name in array_columns})
            .withColumns(
                {name: _to_deduplicated_map(col(name)) for name in array_columns}
            )
        )
        seq_num = len(list_names(self.spark, self.folder))
        entries.write.parquet(
            posixpath.join(self.folder, f"{seq_num:010d}-{uuid.uuid4().hex}")
        )

    def record(
        self,
        experiment: str,
        logged_at: datetime,
        metrics: Mapping[str, float | None],
        params: Mapping[str, object],
    ) -> None:
        """Log a single run."""
        pairs = [
            (name, None if value is None else str(value))
            for name, value in params.items()
        ]
        run = (experiment, logged_at, list(metrics.items()), pairs)
        self.append(create_local_table(self.spark, [run], EXPERIMENT_RUNS.schema))

    def long(self) -> DataFrame:
        """Return one row per entry and populated field. An entry with none still yields one row."""
        metrics = map_filter(
            "metrics", lambda _, value: value.isNotNull() & ~isnan(value)
        )
        params = map_filter("params", lambda _, value: value.isNotNull())
        fields = concat(
            transform(map_entries(metrics), _metric_field),
            transform(map_entries(params), _param_field),
        )
        return self._entries(self.spark).select(
            "experiment", "logged_at", inline_outer(fields)
        )

    def wide(self) -> DataFrame:
        """Pivot the log to one row per entry and one column per field, with nulls where missing.

        The number of columns is not capped, and they are ordered by the append that introduced
        them. Names may differ only by case, so the result uses a case-sensitive session. A metric
        whose name collides with another field shares that column as a string. Parameters take
        precedence over metrics, and metrics over fixed fields.
        """
        session = self.spark.newSession()
        session.conf.set("spark.sql.caseSensitive", True)
        entries = self._entries(session).withColumns(
            {
                "metrics": transform_values(
                    "metrics", lambda _, x: nanvl(x, lit(None))
                ),
                "params": transform_keys(
                    "params", lambda x, _: concat(lit(PARAM_PREFIX), x)
                ),
            }
        )
        key = explode(concat(map_keys("metrics"), map_keys("params")))
        # Only one row per output column is collected to the driver.
        first_seen = (
            entries.select("append", key.alias("name"))
            .groupBy("name")
            .agg(F.min("append"))
        )
        ordered_fields = sorted(first_seen.collect(), key=lambda row: row[::-1])
        fields = dict.fromkeys([*FIXED_FIELDS, *(name for name, _ in ordered_fields)])
        return entries.select(*(_cell(field).alias(field) for field in fields))

    def export_wide(self, output: OutputFolder) -> list[str]:
        """Write the wide format as the ``run_log_wide`` report and return its headers."""
        wide_df = self.wide()
        output.write_reports({WIDE_REPORT: wide_df})
        return wide_df.columns

    def _entries(self, session: SparkSession) -> DataFrame:
        if exists(session, self.folder):
            reader = session.read.schema(_ENTRY_SCHEMA)
            entries = reader.parquet(self.folder, recursiveFileLookup=True)
            append_dir = split_part("_metadata.file_path", lit("/"), lit(-2))
            entries = entries.withColumn("append", append_dir)
        else:
            entries = create_local_table(session, [], f"{_ENTRY_SCHEMA}, append string")
        # Date formatting would apply the session time zone and shift timestamps in DST gaps.
        truncated_timestamp = substring_index(col("logged_at").cast("string"), ".", 1)
        return entries.withColumn("logged_at", truncated_timestamp)


def read_wide_cells(
    spark: SparkSession, output: OutputFolder, headers: Sequence[str]
) -> DataFrame:
    """Read the wide report and unpivot it to one row per entry and non-fixed field."""
    field_names = list(headers[len(FIXED_FIELDS) :])
    value_columns = [f"cell_{i}" for i in range(len(field_names))]
    df = spark.read.csv(
        output.path(WIDE_REPORT),
        ", ".join(
            f"{name} string" for name in (*FIXED_FIELDS.values(), *value_columns)
        ),
        header=True,
        escape='"',
        multiLine=True,
        lineSep="\n",
        maxColumns=len(headers) + 1,
    )
    fields = lit(field_names).cast("array<string>").alias("field")
    values = array(*value_columns).cast("array<string>").alias("text")
    is_param = col("field").startswith(PARAM_PREFIX)
    value = nullif("text", lit(""))
    return df.select(
        "experiment", "logged_at", inline(arrays_zip(fields, values))
    ).select(
        "experiment",
        "logged_at",
        "field",
        when(~is_param, value).cast("double").alias("metric_value"),
        when(is_param, value).alias("param_value"),
    )


def _cell(field: str) -> Column:
    metric = col("metrics")[field]
    if field in FIXED_FIELDS:
        metric_override = when(
            map_contains_key("metrics", field), metric.cast("string")
        )
        return metric_override.otherwise(col(FIXED_FIELDS[field]))
    if field.startswith(PARAM_PREFIX):
        param = when(map_contains_key("params", field), col("params")[field])
        return param.otherwise(metric.cast("string"))
    return metric


def _sort_by_name(items: Column) -> Column:
    """Sort array elements by name and then original index, dropping those with a null name."""

    def add_index(item: Column, index: Column) -> Column:
        return struct(item["name"].alias("name"), index, item["value"].alias("value"))

    return sort_array(
        F.filter(transform(items, add_index), lambda item: item["name"].isNotNull())
    )


def _to_deduplicated_map(items: Column) -> Column:
    """Convert a sorted array to a map of the last value per name. Null becomes an empty map."""
    deduped = F.filter(
        items, lambda item, i: ~item["name"].eqNullSafe(get(items, i + 1)["name"])
    )
    return coalesce(map_from_arrays(deduped["name"], deduped["value"]), create_map())


def _metric_field(item: Column) -> Column:
    return _field_struct(item["key"], item["value"], lit(None).cast("string"))


def _param_field(item: Column) -> Column:
    name = concat(lit(PARAM_PREFIX), item["key"])
    return _field_struct(name, lit(None).cast("double"), item["value"])


def _field_struct(name: Column, metric: Column, param: Column) -> Column:
    return struct(
        name.alias("field"), metric.alias("metric_value"), param.alias("param_value")
    )
