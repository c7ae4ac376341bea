"""Join helpers that tolerate key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_LISTED_KEYS = 500
_BYTES_PER_CELL = 16
# Log2 of the maximum number of 64-bit words in a hash bitmap.
_BITMAP_WORD_BITS = 20
# Spark's default size estimate for a source with no statistics.
_UNKNOWN_BYTES = 2**63 - 1

Prefilter = Callable[[DataFrame], DataFrame]


def null_safe_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``df`` on ``keys`` using null-safe equality.

    A null-safe join shuffles on derived keys, so it shares no partitioning with upstream or
    downstream operators. This lets adaptive query execution split the partition of a hot key.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``table`` is at most ``max_bytes``.

    A larger table is returned unchanged for a shuffle join. The estimate supports strings, numbers
    and arrays of them. It triggers a job, so pass a table that is cheap to re-read.
    """
    return (
        broadcast(table)
        if table.agg(_estimate_size_bytes(table)).first()[0] <= max_bytes
        else table
    )


def build_key_prefilter(
    batch_df: DataFrame,
    key: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
    store: Callable[[DataFrame], DataFrame] | None = None,
    for_table: DataFrame | None = None,
) -> Prefilter:
    """Build a transform that drops rows whose ``key`` is not in ``batch_df``, before any shuffle.

    A small key set becomes an IN filter, which lets Parquet skip non-matching row groups. A larger
    set is broadcast, with a range filter pushed down to the scan. If it is too large to broadcast,
    only the range filter applies, so the prefilter can precede a join but never replace it.
    If ``store`` is given to materialize the keys, the batch is read once. Otherwise it is read
    several times and must be deterministic.

    If the target ``for_table`` is no larger than the batch, the transform is a no-op and the batch
    is not read, since extracting its keys would cost more than a full scan of the target.
    """
    if (
        for_table is not None
        and _estimate_source_bytes(for_table)
        <= _estimate_source_bytes(batch_df)
        < _UNKNOWN_BYTES
    ):
        return whole
    keys, key_col = batch_df.select(key).distinct(), col(key)
    if store:
        keys = store(keys)
    size_bytes, n_keys, min_key, max_key, has_null = keys.agg(
        _estimate_size_bytes(keys),
        count(key),
        F.min(key),
        F.max(key),
        bool_or(key_col.isNull()),
    ).first()
    can_broadcast = size_bytes <= max_bytes
    use_in_filter = can_broadcast and n_keys <= MAX_LISTED_KEYS
    if use_in_filter:
        predicate = key_col.isin([row[key] for row in keys.dropna().collect()])
    else:
        predicate = key_col.between(min_key, max_key)
    if has_null:
        predicate |= key_col.isNull()
    if use_in_filter or not can_broadcast:
        return lambda table: table.filter(predicate)
    return lambda table: null_safe_join(
        table.filter(predicate), broadcast(keys), [key], "left_semi"
    )


def split_by_hash_bitmap(
    df: DataFrame, keys: Sequence[str], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches by the ``xxhash64`` of ``keys``.

    ``hashes_df`` is broadcast as a bounded-size bitmap, so ``df`` is read twice but not shuffled.
    """

    def word_index(hash_col: Column) -> Column:
        return shiftrightunsigned(hash_col, 64 - _BITMAP_WORD_BITS)

    def bit_mask(hash_col: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(hash_col, 64).cast("int")
        )

    build_hash = col(hashes_df.columns[0])
    probe_hash = xxhash64(*keys)
    bitmap_df = hashes_df.groupBy(word_index(build_hash).alias("_word")).agg(
        bit_or(bit_mask(build_hash)).alias("_bits")
    )
    joined_df = df.join(
        broadcast(bitmap_df), word_index(probe_hash) == col("_word"), "left"
    )
    is_set = coalesce(col("_bits").bitwiseAND(bit_mask(probe_hash)), lit(0)) != 0
    return joined_df.filter(is_set).drop(*bitmap_df.columns), joined_df.filter(
        ~is_set
    ).drop(*bitmap_df.columns)


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` on all columns of ``keys``, null-safe. Both inputs are read several times.

    If ``keys`` is too large to broadcast, hashes are matched first so that full rows are shuffled
    only for candidate matches.
    """
    key_cols = keys.columns
    if keys.agg(_estimate_size_bytes(keys)).first()[0] <= MAX_BROADCAST_BYTES:
        return null_safe_join(df, broadcast(keys), key_cols, "left_anti")
    key_hash = xxhash64(*key_cols).alias("hash")
    common_hashes_df = keys.select(key_hash).join(
        df.select(key_hash), "hash", "left_semi"
    )
    candidates_df, unmatched_df = split_by_hash_bitmap(df, key_cols, common_hashes_df)
    return unmatched_df.unionByName(
        null_safe_join(candidates_df, keys, key_cols, "left_anti")
    )


def whole(table: DataFrame) -> DataFrame:
    """Return ``table`` unchanged (a no-op prefilter)."""
    return table


def _estimate_source_bytes(table: DataFrame) -> int:
    """Estimate the total size of a table's sources from plan statistics, without running a job."""
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def _estimate_size_bytes(table: DataFrame) -> Column:
    string_cols = [name for name, data_type in table.dtypes if data_type == "string"]
    array_cols = [
        name for name, data_type in table.dtypes if data_type.startswith("array")
    ]
    string_bytes = octet_length(concat_ws("", lit(""), *string_cols)).cast("long")
    n_cells = sum(
        (coalesce(array_size(name), lit(0)) for name in array_cols), len(table.columns)
    )
    return coalesce(F.sum(string_bytes + _BYTES_PER_CELL * n_cells), lit(0))
