"""Skew-aware row numbers, lags and running totals within ordered groups.

A window function sorts each group in one task. That works for a student with a dozen terms, but
not for a hot key such as a student ID shared by every visitor. Groups are therefore counted first,
and skewed groups are range-partitioned. The window is evaluated per partition and then adjusted
with a *carryover*: the row count, totals and last values of the preceding partitions. The result
is identical to that of a single window over the whole group.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    reverse,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from termwise.operators.joins import null_safe_join
from termwise.workspace import materialize

# Session config for the row count above which a group is split. If unset, the threshold is
# the average row count per shuffle partition, but at least ``MIN_LONG_GROUP_ROWS``.
SKEW_THRESHOLD_SETTING = "spark.termwise.longGroupRows"
MIN_LONG_GROUP_ROWS = 50_000
# Approximate maximum rows sorted per task, regardless of the shuffle partition count.
TASK_ROWS = 250_000
# With more large groups than this, all rows are range-partitioned instead of listing the groups.
MAX_LISTED_GROUPS = 10_000
# Partitions for a group at the threshold; larger ones get more, up to the shuffle partition count.
_PARTITIONS_PER_SKEWED_GROUP = 4
# Each partition costs a sorter and a file, so this default cap is exceeded only for ``TASK_ROWS``.
_PARTITIONS_PER_CORE = 4
# Groups are counted in hash buckets if the threshold is several times the average bucket size.
_BUCKETS, _BUCKETS_PER_LONG_GROUP = 2**16, 8

POSITION = "_position"
_PARTITION_ID = "_run"
_IS_PARTITION_START = "_starts_run"
_IS_PARTITION_END = "_ends_run"


def lag_name(column: str, distance: int) -> str:
    """Return the :func:`with_lookback` column name for the value ``distance`` rows earlier."""
    return f"_{column}_lag{distance}"


def total_name(column: str) -> str:
    """Return the :func:`with_lookback` column name for the sum over all preceding rows."""
    return f"_{column}_before"


@dataclass(frozen=True)
class LookbackSpec:
    """The lags and running totals to add to each row, along with its 1-based ``POSITION``.

    Attributes:
        lags: The number of lagged values to add per column. Missing values are null.
        totals: The columns to sum over all preceding rows. An empty sum is 0.
    """

    lags: Mapping[str, int] = field(default_factory=dict)
    totals: Sequence[str] = ()

    @property
    def lag_steps(self) -> list[tuple[str, int]]:
        """The (column, offset) pair for each lag."""
        return [
            (name, offset)
            for name, n_lags in self.lags.items()
            for offset in range(1, n_lags + 1)
        ]

    @property
    def columns(self) -> list[str]:
        """The names of all added columns."""
        lag_cols = [lag_name(name, offset) for name, offset in self.lag_steps]
        return [POSITION, *lag_cols, *map(total_name, self.totals)]


@dataclass(frozen=True)
class LongGroups:
    """The row predicate and range partition count for skewed groups too large for one task.

    ``n_other_rows`` is the total row count of the non-skewed groups, if known.
    """

    rows: Column
    n_runs: int
    n_other_rows: int = 0

    @property
    def exist(self) -> bool:
        """Whether any group is skewed."""
        return self.n_runs > 0

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "LongGroups":
        """Detect skewed groups by counting rows per key hash. Triggers a Spark job.

        A hash collision only routes a small group through the skew path. A bucketed hash is thus
        tried first, which bounds each task's aggregation state regardless of key cardinality.
        """
        configured_threshold = df.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, None)
        min_rows = (
            MIN_LONG_GROUP_ROWS
            if configured_threshold is None
            else int(configured_threshold)
        )
        key_hash = xxhash64(*keys)
        n_partitions = shuffle_partitions(df)
        for group_key in (pmod(key_hash, _BUCKETS), key_hash):
            group_sizes = dict(
                df.groupBy(group_key.alias("group"))
                .count()
                .groupBy(when(col("count") > min_rows, col("group")))
                .sum("count")
                .take(MAX_LISTED_GROUPS + 1)
            )
            if (
                sum(group_sizes.values()) / _BUCKETS * _BUCKETS_PER_LONG_GROUP
                <= min_rows
            ):
                break
        if len(group_sizes) > MAX_LISTED_GROUPS:
            return cls(lit(True), max(n_partitions, math.ceil(df.count() / TASK_ROWS)))
        n_rows = sum(group_sizes.values())
        threshold = (
            min(n_rows / n_partitions, TASK_ROWS)
            if configured_threshold is None
            else min_rows
        )
        # The None key holds the combined row count of all small groups.
        skewed_sizes = {
            key: size
            for key, size in group_sizes.items()
            if key is not None and size > threshold
        }
        n_skewed_rows = sum(skewed_sizes.values())
        target_partitions = min(
            _PARTITIONS_PER_SKEWED_GROUP * n_skewed_rows // max(min_rows, 1),
            n_partitions,
        )
        if configured_threshold is None:
            cores = df.sparkSession.sparkContext.defaultParallelism
            target_partitions = min(target_partitions, _PARTITIONS_PER_CORE * cores)
        n_range_partitions = max(
            target_partitions, math.ceil(n_skewed_rows / TASK_ROWS)
        )
        return cls(
            group_key.isin(list(skewed_sizes)),
            n_range_partitions,
            n_rows - n_skewed_rows,
        )

    def deal_others(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition the non-skewed rows by ``keys`` if tasks could otherwise be too large.

        Adaptive execution only coalesces partitions, based on their compressed size. This shuffle
        replaces the one that a join or window on the same keys would add.
        """
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_tasks = self.n_other_rows / TASK_ROWS
        if n_tasks <= min(cores, shuffle_partitions(df)):
            return df
        return df.repartition(cores * math.ceil(n_tasks / cores), *keys)


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    spec: LookbackSpec,
    long: LongGroups | None = None,
) -> DataFrame:
    """Add ``spec.columns`` within ordered groups.

    Args:
        df: The input DataFrame.
        keys: The grouping columns; null is treated as a regular key value.
        order_by: The sort order within a group. It must have no ties.
        spec: The lags and running totals to add.
        long: The skewed groups to split, if already detected on a table that is cheaper to compute
            than ``df``. This only affects task balance, never the result.
    """
    needs_skew_detection = long is None
    long = long or LongGroups.find(df, keys)
    non_skewed_df = df.filter(~long.rows) if long.exist else df
    if needs_skew_detection:
        non_skewed_df = long.deal_others(non_skewed_df, keys)
    windowed_df = _lookback_by_window(non_skewed_df, keys, order_by, spec)
    if not long.exist:
        return windowed_df
    return windowed_df.unionByName(
        _lookback_by_range_partition(
            df.filter(long.rows), keys, order_by, spec, long.n_runs
        )
    )


def next_row_lookback(
    df: DataFrame, keys: Sequence[str], position: str, spec: LookbackSpec
) -> DataFrame:
    """Return one row per group with the ``spec.columns`` that its next row would have.

    The ``position`` column must number each group's rows from 1 without gaps. No sort is needed,
    and groups of any size are partially aggregated before the shuffle.
    """
    position_col = col(position)

    def collect_last_values(name: str, n_lags: int) -> Column:
        """Collect the last ``n_lags`` values, taking the latest per position modulo ``n_lags``."""
        values = (
            max_by(name, when(position_col % n_lags == remainder, position_col))
            for remainder in range(n_lags)
        )
        return array(*values).alias(name)

    def get_lag(name: str, offset: int) -> Column:
        return get(name, pmod(col(POSITION) - offset, spec.lags[name]).cast("int"))

    aggregated_df = df.groupBy(*keys).agg(
        (count("*") + 1).alias(POSITION),
        *(collect_last_values(name, n_lags) for name, n_lags in spec.lags.items()),
        *(
            coalesce(F.sum(name), lit(0)).alias(total_name(name))
            for name in spec.totals
        ),
    )
    lag_cols = {
        lag_name(name, offset): get_lag(name, offset) for name, offset in spec.lag_steps
    }
    return aggregated_df.withColumns(lag_cols).select(*keys, *spec.columns)


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
    rank_type: str = "int",
) -> DataFrame:
    """Add a 1-based row number column, either globally or ``within`` groups.

    The input is evaluated once and can be of any size.
    """
    materialized_df = materialize(df).withColumn("_all", lit(0))
    ranked_df = with_lookback(
        materialized_df, within or ["_all"], order_by, LookbackSpec()
    )
    return ranked_df.select(*df.columns, col(POSITION).cast(rank_type).alias(name))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _lookback_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    spec: LookbackSpec,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    lookback_cols = {POSITION: row_number().over(window).cast("long")}
    for name, offset in spec.lag_steps:
        lookback_cols[lag_name(name, offset)] = lag(name, offset).over(window)
    for name in spec.totals:
        lookback_cols[total_name(name)] = coalesce(
            F.sum(name).over(preceding_window), lit(0)
        )
    return df.withColumns(lookback_cols)


def _lookback_by_range_partition(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    spec: LookbackSpec,
    n_runs: int,
) -> DataFrame:
    partitioned_df = (
        df.repartitionByRange(n_runs, *keys, *order_by)
        .withColumn(_PARTITION_ID, spark_partition_id())
        .repartitionById(n_runs, _PARTITION_ID)
    )
    partition_window = Window.partitionBy(_PARTITION_ID).orderBy(*keys, *order_by)
    boundary_flags = {
        _IS_PARTITION_START: lag(_PARTITION_ID).over(partition_window).isNull(),
        _IS_PARTITION_END: lead(_PARTITION_ID).over(partition_window).isNull(),
    }
    # Range boundaries are nondeterministic across evaluations, so materialize the partitions once.
    partial_df = materialize(
        _lookback_by_window(
            partitioned_df, [_PARTITION_ID, *keys], order_by, spec
        ).withColumns(boundary_flags)
    )
    # Safe to broadcast: at most two rows per shuffle partition, regardless of input size.
    carryovers = broadcast(_compute_carryovers(partial_df, keys, spec))
    joined_df = null_safe_join(partial_df, carryovers, [_PARTITION_ID, *keys])
    return joined_df.withColumns(_columns_with_carryover(spec)).select(
        *df.columns, *spec.columns
    )


def _carryover_name(column: str) -> str:
    return f"_handed_{column}"


def _compute_carryovers(
    partial_df: DataFrame, keys: Sequence[str], spec: LookbackSpec
) -> DataFrame:
    """Compute the carryover from preceding partitions for each group at a partition boundary.

    Only a partition's last group can continue into the next, and its last row holds all its state.
    """
    position = col(POSITION)
    latest_first_window = Window.partitionBy(*keys, _PARTITION_ID).orderBy(
        position.desc()
    )
    boundary_df = (
        partial_df.filter(col(_IS_PARTITION_START) | col(_IS_PARTITION_END))
        .repartition(*keys)
        .withColumn("_from_end", row_number().over(latest_first_window))
        .filter(col("_from_end") == 1)
    )
    group_window = Window.partitionBy(*keys).orderBy(_PARTITION_ID)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_cols = {POSITION: F.sum(position).over(preceding_window)}
    for name in spec.totals:
        partition_total = col(total_name(name)) + coalesce(name, lit(0))
        carryover_cols[total_name(name)] = F.sum(partition_total).over(preceding_window)
    for name, n_lags in spec.lags.items():
        recent_values = array(
            name, *(lag_name(name, offset) for offset in range(1, n_lags))
        )
        tail = F.slice(recent_values, 1, least(position, lit(n_lags)).cast("int"))
        preceding_tails = collect_list(tail).over(group_window.rowsBetween(-n_lags, -1))
        carryover_cols[name] = flatten(reverse(preceding_tails))
    return boundary_df.select(
        _PARTITION_ID,
        *keys,
        *(
            expr.alias(_carryover_name(col_name))
            for col_name, expr in carryover_cols.items()
        ),
    )


def _columns_with_carryover(spec: LookbackSpec) -> dict[str, Column]:
    """Build expressions that combine per-partition window results with their carryover."""
    position = col(POSITION)
    adjusted_cols = {
        name: col(name) + coalesce(_carryover_name(name), lit(0))
        for name in (POSITION, *map(total_name, spec.totals))
    }
    for name, offset in spec.lag_steps:
        local_lag = col(lag_name(name, offset))
        carryover_lag = get(_carryover_name(name), (offset - position).cast("int"))
        adjusted_cols[lag_name(name, offset)] = when(
            position > offset, local_lag
        ).otherwise(carryover_lag)
    return adjusted_cols
