"""Group large numbers of small records without per-row shuffle overhead.

Each task sorts its records by group and emits one compressed Arrow block per group. This costs
a few bytes per record, compared with tens of bytes for a Spark row.
"""

from collections.abc import Callable, Iterable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termwise.llm.arrays import find_run_offsets
from termwise.llm.batches import Batches, Columns, groups, map_batches
from termwise.operators.sequences import shuffle_partitions

MAX_FAN_OUT = 4096

_BUFFER_BYTES = 32 << 20
_BLOCK_SCHEMA = "address int, records binary"

Step = Callable[[pa.RecordBatch], Columns]
BatchTransform = Callable[[Batches], Iterable[Columns]]


def run_grouped_steps(
    df: DataFrame, mapper: BatchTransform, *steps: Step, n_groups: int, schema: str
) -> DataFrame:
    """Apply ``mapper``, then run each step on every complete group of the preceding output.

    Records must have a ``group`` column in ``[0, n_groups)``, and each group must fit in memory.
    The last step's output must match ``schema``. If ``n_groups`` exceeds ``MAX_FAN_OUT``, a
    two-stage shuffle is used because per-group blocks would be too small.
    """
    transform = mapper
    for step in steps:
        if n_groups > MAX_FAN_OUT:
            df = _shuffle(df, transform, MAX_FAN_OUT)
            transform = _deserialize_records
        df = _shuffle(df, transform, n_groups)
        transform = partial(_apply_per_group, step)
    return map_batches(df, transform, schema)


def _shuffle(df: DataFrame, transform: BatchTransform, num_buckets: int) -> DataFrame:
    blocks_df = map_batches(
        df,
        lambda batches: _serialize_records(transform(batches), num_buckets),
        _BLOCK_SCHEMA,
    )
    num_partitions = min(num_buckets, shuffle_partitions(df))
    return blocks_df.repartitionById(num_partitions, "address").sortWithinPartitions(
        "address"
    )


def _serialize_records(
    records: Iterable[Columns], num_buckets: int
) -> Iterable[Columns]:
    buffer, buffered_bytes = [], 0
    for batch in map(pa.record_batch, records):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield _build_blocks(pa.concat_batches(buffer), num_buckets)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_blocks(pa.concat_batches(buffer), num_buckets)


def _build_blocks(records: pa.RecordBatch, num_buckets: int) -> Columns:
    bucket_ids = (records["group"].to_numpy() % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = find_run_offsets(bucket_ids[order])
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    blocks = []
    for start, end in pairwise(offsets):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write(records.take(order[start:end]))
        blocks.append(sink.getvalue().to_pybytes())
    return {"address": bucket_ids[order[offsets[:-1]]], "records": blocks}


def _deserialize_records(batches: Batches) -> Batches:
    for batch in batches:
        for block in batch["records"]:
            options = pa.ipc.IpcReadOptions(use_threads=False)
            yield from pa.ipc.open_stream(block.as_buffer(), options=options)


def _apply_per_group(step: Step, batches: Batches) -> Iterable[Columns]:
    return map(step, groups(_deserialize_records(batches), "group"))
