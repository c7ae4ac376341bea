"""Helpers for reshaping DataFrames and creating small in-memory tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, spark_partition_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_PARTIAL_SKETCHES = 8_192
SKETCH_PARTS = 256


def melt(
    df: DataFrame,
    columns: Mapping[str, Column] | Sequence[str],
    name_column: str,
    value_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format so that they can be aggregated in a single pass."""
    if isinstance(columns, Mapping):
        df = df.select(*keep, *alias_columns(columns))
    return df.unpivot(list(keep), list(columns), name_column, value_column)


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def aggregate_to_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Aggregate in a single pass, returning one row per mapping of column names to aggregates.

    Every row is returned even if the input is empty.
    """
    structs = [struct(*alias_columns(exprs)) for exprs in row_exprs]
    return df.agg(array(*structs).alias("results")).select(inline("results"))


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count of a narrow materialized table without a shuffle.

    One task merges a group's sketches from all partitions, and a sketch is far larger than a sum.
    """
    return df.coalesce(MAX_PARTIAL_SKETCHES)


def sketch_salt() -> Column:
    """Return a salt to add to the grouping key so that sketches are merged in two stages.

    Unlike :func:`coalesce_for_sketches`, it preserves the parallelism of upstream scans and joins.
    """
    return (spark_partition_id() % SKETCH_PARTS).alias("part")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Return the columns of a mapping, each aliased to its key."""
    return [expr.alias(name) for name, expr in columns.items()]


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Collect a fixed-size summary so that it can be written and returned without recomputation."""
    return summary.sparkSession.createDataFrame(summary.toArrow(), summary.schema)
