"""Helpers for running vectorized Python over a DataFrame in size-bounded Arrow batches."""

import ctypes
import math
import string
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct, translate
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from termwise.llm.arrays import find_run_offsets
from termwise.operators.shapes import alias_columns

BATCH_SIZE = 1 << 20

_ROW_SIZE = 16
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with invalid UTF-8 converted to replacement characters."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def split_batches(
    batches: Batches, column: str = "text", size: int = BATCH_SIZE
) -> Batches:
    """Regroup rows into batches of about ``size`` bytes or list elements of ``column``."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_size = 0
        for batch in batches:
            values = batch[column]
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            row_sizes = length_fn(values).fill_null(0).to_numpy() + _ROW_SIZE
            batch_ids = (total_size + np.cumsum(row_sizes)) // size
            total_size += row_sizes.sum()
            for start, end in pairwise(find_run_offsets(batch_ids)):
                yield batch_ids[start], batch.slice(start, end - start)

    for _, slices in groupby(iter_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])


def groups(batches: Batches, *keys: str, max_bytes: float = math.inf) -> Batches:
    """Yield one batch per run of equal keys. Runs larger than ``max_bytes`` may be split."""
    buffer, buffered_bytes, current_key = [], 0, None
    for batch in batches:
        key_columns = [batch[key].to_numpy(False) for key in keys]
        for start, end in pairwise(find_run_offsets(*key_columns)):
            key = [column[start] for column in key_columns]
            if buffer and (key != current_key or buffered_bytes > max_bytes):
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch.slice(start, end - start))
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def build_struct_lists(offsets: np.ndarray, **fields: Any) -> pa.Array:
    """Build an Arrow array with one list of structs per segment of the field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def map_batches(
    df: DataFrame, compute: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields arrays or lists keyed by column name."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in compute(batches):
            yield pa.RecordBatch.from_struct_array(
                _build_struct_array(columns, arrow_type)
            )
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def add_computed_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to the inputs as Arrow arrays.

    Each call receives about ``size`` bytes or elements of the first input. Only the inputs leave
    the JVM. Existing columns with the same name as a new column are replaced.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @arrow_udf(output_schema)
    def compute_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, arrays), "input_0", size
        ):
            yield _build_struct_array(compute(*batch.columns), arrow_type)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    input_struct = struct(
        *[value.alias(f"input_{i}") for i, value in enumerate(inputs)]
    )
    # Mark the UDF nondeterministic so a downstream filter does not rerun it in a second worker.
    temp_col = f"result_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, compute_udf.asNondeterministic()(input_struct))
    return df.withColumns(
        {name: col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def left_join_columns(
    df: DataFrame, lookup_df: DataFrame, **join_keys: Column
) -> DataFrame:
    """Left-join the non-key columns of ``lookup_df`` onto ``df``.

    ``join_keys`` maps key columns of ``lookup_df`` to expressions on ``df``. Existing columns with
    the same name as a new column are replaced.
    """
    new_cols = [name for name in lookup_df.columns if name not in join_keys]
    left_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in new_cols
    ]
    keyed_df = df.select(struct("*").alias("row"), *alias_columns(join_keys))
    return keyed_df.join(lookup_df, list(join_keys), "left").select(
        *left_cols, *new_cols
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's Arrow batch size limit unless it is already set in the session.

    Text data fills batches to the limit, and each is held in several off-heap buffers in transit.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Release freed memory to the OS after a task so idle workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _build_struct_array(columns: Columns, struct_type: pa.StructType) -> pa.StructArray:
    def to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    arrays = [to_arrow_array(columns[field.name], field.type) for field in struct_type]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))
