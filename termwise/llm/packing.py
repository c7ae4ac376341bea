"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Documents longer than the context window are split into full-length chunks plus a remainder.
Chunks are hash-partitioned into shards and sorted by descending length within each shard. A
segment tree over the remaining capacities finds the best-fit open window for each chunk.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from termwise.llm.arrays import lengths_to_offsets, split_segments
from termwise.llm.batches import (
    Batches,
    Columns,
    doc_id,
    map_batches,
    split_batches,
    text,
)
from termwise.llm.byte_pairs import ID_TYPE, Vocabulary
from termwise.llm.words import from_byte_buffer, to_byte_buffer
from termwise.operators.sequences import shuffle_partitions

CONTEXT_LENGTH = 2048
DOCS_PER_SHARD = 10_000

_SHARED_BYTES = 3 << 20
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)


def tokenize_and_split(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` and split into chunks of at most ``window`` tokens.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` (document token count) and ``token_ids`` (little-endian uint32). Null or empty
    text produces only ``end_id``. Every input row is treated as a document, including duplicates
    and rows with a null ID. Other columns are ignored.
    """

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        encode = vocabulary.encoder()
        for batch in split_batches(batches, size=_SHARED_BYTES):
            ids, byte_offsets = to_byte_buffer(encode(batch["text"]))
            ids = np.insert(
                ids.view(ID_TYPE), byte_offsets[1:] // ID_TYPE.itemsize, end_id
            )
            doc_tokens = np.diff(byte_offsets) // ID_TYPE.itemsize + 1
            row_indices, starts, lengths = split_segments(doc_tokens, window)
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[row_indices],
                "token_ids": from_byte_buffer(
                    ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                ),
            }

    return map_batches(
        docs_df.select(doc_id(), text()), tokenize_batches, _PIECE_SCHEMA
    )


def compute_num_shards(docs_df: DataFrame, docs_per_shard: int = DOCS_PER_SHARD) -> int:
    """Return a shard count that bounds task memory while keeping padding overhead low."""
    return max(1, -(-docs_df.count() // docs_per_shard))


def pack_pieces(
    chunks_df: DataFrame, shards: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Length ties are broken by ``doc_id`` (nulls first) and ``start``, so the result depends on
    ``shards`` but not on input partitioning. Duplicate chunks are each packed. Sequence IDs are
    unique but not necessarily consecutive. Existing ``sequence_id`` and ``offset`` columns are
    replaced and all others are preserved. Empty input returns no rows.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    shard = pmod(xxhash64("doc_id", "start"), lit(shards)).cast("int")
    num_partitions = min(shards, shuffle_partitions(chunks_df))
    sharded_df = (
        chunks_df.select(shard.alias("shard"), struct("*").alias("piece"))
        .repartitionById(num_partitions, "shard")
        .sortWithinPartitions(
            "shard", desc("piece.length"), "piece.doc_id", "piece.start"
        )
    )
    schema = (
        StructType([*sharded_df.schema])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    packed_df = sharded_df.mapInArrow(partial(_assign_windows, shards, window), schema)
    return packed_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into sequences with ``token_ids``, ``n_tokens`` and ``n_padding``.

    Each sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "token_ids")))["token_ids"]
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(window - col("n_tokens"))
    pad_bytes = lit(np.full(window, pad_id, ID_TYPE).tobytes())
    token_ids = concat(
        aggregate("pieces", lit(b""), lambda acc, chunk: concat(acc, chunk)),
        substring(pad_bytes, 1, (pad_length * ID_TYPE.itemsize).cast("int")),
    )
    return sequences_df.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        "n_tokens",
        pad_length.alias("n_padding"),
    )


class OpenWindows:
    """Best-fit bin packer that indexes windows by remaining capacity in a max segment tree."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window and return the window index and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens has no place in {self.capacity}"
            )
        if self._tree[1] < length:
            window, remaining = self.opened, self.capacity
            self.opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            remaining = node - self._leaves
            window = self._with_room[remaining].pop()
            self._update(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(window)
            self._update(remaining - length)
        return window, self.capacity - remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def _assign_windows(shards: int, window: int, batches: Batches) -> Batches:
    # Rows are sorted by shard, so only the current shard's windows need to be cached.
    get_windows = lru_cache(1)(lambda shard: OpenWindows(window))
    for batch in batches:
        chunks = zip(
            batch["shard"].to_pylist(), batch["piece"].field("length").to_pylist()
        )
        window_index, offset = np.array(
            [get_windows(shard).place(length) for shard, length in chunks]
        ).T
        sequence_id = window_index * shards + batch["shard"].to_numpy()
        batch = batch.append_column("sequence_id", pa.array(sequence_id))
        yield batch.append_column("offset", pa.array(offset))
