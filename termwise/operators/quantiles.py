"""Exact and approximate quantiles for series of any length.

Spark's built-in ``percentile`` collects a group's distinct values in one task. This module first
aggregates to *value counts*, then finds the target ranks with a cumulative sum over the sorted
values. For high-cardinality data, a sketch first brackets those ranks, and only the values inside
the brackets are counted individually.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    arrays_zip,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from termwise.operators.joins import broadcast_if_small, null_safe_join
from termwise.operators.sequences import LookbackSpec, with_lookback, total_name
from termwise.operators.shapes import sketch_salt
from termwise.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQRS = 1.5
# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
# A bracket extends ten times that error on each side. It is guaranteed to contain both neighbours
# of the target rank once a series has at least RANK_ACCURACY / 2 values.
_BRACKET_MARGIN = 10 / RANK_ACCURACY
_MIN_BRACKETED_VALUES = RANK_ACCURACY // 2
_POINTS_PER_PART = 2_000
_CHUNK_ROWS = 250_000


def count_values(values_df: DataFrame) -> DataFrame:
    """Count rows per ``series`` and ``value`` as ``n``, and materialize the result for reuse."""
    return materialize(values_df.groupBy("series", "value").agg(count("*").alias("n")))


def count_column_values(df: DataFrame, max_points: int | None = None) -> DataFrame:
    """Count values like :func:`count_values`, using each column's 0-based index as its series.

    Nulls and NaNs are skipped. Tasks aggregate in chunks to avoid creating one row per cell.
    With ``max_points``, each chunk's values are rounded up to at most that many distinct values,
    for a relative rank error below ``1 / max_points``.
    """

    def count_chunk(chunk: Sequence[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series, column in enumerate(pa.Table.from_batches(chunk).columns):
            values = column.to_numpy()
            values, counts = np.unique(values[~np.isnan(values)], return_counts=True)
            if max_points and len(values) > max_points:
                ranks = np.cumsum(counts)
                indices = np.flatnonzero(
                    np.diff(ranks * max_points // ranks[-1], prepend=0)
                )
                values = values[indices]
                counts = np.diff(ranks[indices], prepend=0)
            columns = [np.full(len(values), series, np.int32), values, counts]
            yield pa.record_batch(columns, ["series", "value", "n"])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= _CHUNK_ROWS:
                yield from count_chunk(chunk)
                chunk = []
        if chunk:
            yield from count_chunk(chunk)

    names = [f"_{i}" for i in range(len(df.columns))]
    numeric_df = df.toDF(*names).select(*(col(name).cast("double") for name in names))
    partial_counts_df = numeric_df.mapInArrow(
        count_partition, "series int, value double, n long"
    )
    return materialize(
        partial_counts_df.groupBy("series", "value").agg(F.sum("n").alias("n"))
    )


def approx_even_quantiles(
    df: DataFrame, n_quantiles: int, accuracy: int
) -> list[list[float]]:
    """Return the approximate medians of ``n_quantiles`` equal-frequency bins for each column.

    A column with no values yields an empty list. No sampling is used, and the relative rank error
    is below ``1 / accuracy``.
    """
    counts_df = count_column_values(df, accuracy)
    n_preceding = col(total_name("n"))
    totals_df = counts_df.groupBy("series").agg(F.sum("n").alias("n_values"))
    ranked_df = with_lookback(
        counts_df, ["series"], ["value"], LookbackSpec(totals=["n"])
    )
    start_index, end_index = (
        floor(rank * n_quantiles / col("n_values") + 0.5)
        for rank in (n_preceding, n_preceding + col("n"))
    )
    repeated_value = explode(
        array_repeat("value", (end_index - start_index).cast("int"))
    )
    quantile_rows = (
        ranked_df.join(broadcast(totals_df), "series")
        .select("series", repeated_value)
        .collect()
    )
    quantiles: list[list[float]] = [[] for _ in df.columns]
    for series, value in sorted(quantile_rows):
        quantiles[series].append(value)
    return quantiles


def brackets(probabilities: Iterable[float]) -> Column:
    """Aggregate ``value`` to a lower and upper bound per quantile, or null if too few values."""
    bound_probabilities = [
        p + sign * _BRACKET_MARGIN for p in probabilities for sign in (-1, 1)
    ]
    bounds = percentile_approx(
        "value", [min(max(x, 0.0), 1.0) for x in bound_probabilities], RANK_ACCURACY
    )
    return when(count("value") >= _MIN_BRACKETED_VALUES, bounds).alias("brackets")


def bracketed_quantiles(
    values_df: DataFrame, sketch_df: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and exact quantiles per series, given its ``n_values`` and ``brackets``.

    Values outside the brackets snap to the nearest bound below them, or else to the lowest bound.
    This preserves ranks inside the brackets and leaves only a few distinct values per thousand.
    """
    value = col("value")
    bounds = [col("brackets")[k] for k in range(2 * len(quantiles))]
    clamped_values = [
        when(value >= low, least(value, high)) for low, high in batched(bounds, 2)
    ]
    snapped_value = coalesce(
        greatest(array_min("brackets"), *clamped_values), value
    ).alias("value")
    brackets_df = sketch_df.select("series", "n_values", "brackets")
    counts_df = materialize(
        null_safe_join(
            values_df.filter(value.isNotNull()),
            broadcast_if_small(brackets_df),
            ["series"],
            "inner",
        )
        .groupBy("series", "n_values", snapped_value)
        .agg(count("*").alias("n"))
    )
    return (
        with_lookback(counts_df, ["series"], ["value"], LookbackSpec(totals=["n"]))
        .groupBy("series", "n_values")
        .agg(*(_quantile(p).alias(name) for name, p in quantiles.items()))
    )


def summarize_counts(
    counts_df: DataFrame, quantiles: Mapping[str, float] | None = None
) -> DataFrame:
    """Compute exact statistics per series from value counts, skipping nulls and all-null series.

    Returns ``n_values``, ``mean_value``, ``std_sample``, ``std_population``, ``min_value`` and
    ``max_value``, plus a linearly interpolated quantile for each entry in ``quantiles``.
    """
    value = col("value")
    n = col("n")
    n_values = col("n_values")
    non_null_df = counts_df.filter(value.isNotNull())
    totals_df = non_null_df.groupBy("series").agg(
        F.sum(n).alias("n_values"), (F.sum(value * n) / F.sum(n)).alias("mean_value")
    )
    if quantiles:
        non_null_df = with_lookback(
            non_null_df, ["series"], ["value"], LookbackSpec(totals=["n"])
        )
    sum_of_squares = F.sum(n * F.pow(value - col("mean_value"), 2))
    return (
        null_safe_join(non_null_df, broadcast_if_small(totals_df), ["series"])
        .groupBy("series", "n_values")
        .agg(
            first("mean_value").alias("mean_value"),
            sqrt(try_divide(sum_of_squares, n_values - 1)).alias("std_sample"),
            sqrt(sum_of_squares / n_values).alias("std_population"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(_quantile(p).alias(name) for name, p in (quantiles or {}).items()),
        )
    )


def _quantile(share: float) -> Column:
    position = share * (col("n_values") - 1)
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    return lower + (upper - lower) * (position - floor(position))


def _value_at(position: Column) -> Column:
    return F.max(when(col(total_name("n")) <= position, col("value")))


def box_summary(
    counts_df: DataFrame, quartiles_df: DataFrame | None = None
) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per series from value counts.

    The whiskers are the most extreme values within 1.5 interquartile ranges of the box, inclusive.
    With ``quartiles_df`` from :func:`bracketed_quantiles`, ``counts_df`` may have duplicate values.
    """
    side, n = col("side"), col("n")
    inlier_value = when(side.isNull(), col("value"))
    return (
        _flag_outliers(counts_df, quartiles_df)
        .groupBy("series", "n_values", *QUARTILES)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(when(side == "low", n).otherwise(0)).alias("n_low"),
            F.sum(when(side == "high", n).otherwise(0)).alias("n_high"),
        )
    )


def box_outliers(counts_df: DataFrame) -> DataFrame:
    """Return the distinct values beyond the whiskers, with their ``side`` and count."""
    outliers_df = _flag_outliers(counts_df).filter(col("side").isNotNull())
    return outliers_df.select("series", "side", "value", col("n").alias("n_values"))


def _flag_outliers(
    counts_df: DataFrame, quartiles_df: DataFrame | None = None
) -> DataFrame:
    """Join per-series quartiles to value counts and flag outliers as low or high in ``side``."""
    quartiles_df = (
        summarize_counts(counts_df, QUARTILES) if quartiles_df is None else quartiles_df
    )
    box_stats_df = materialize(quartiles_df.select("series", "n_values", *QUARTILES))
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = WHISKER_IQRS * (q3 - q1)
    side = when(value < q1 - fence_offset, "low").when(
        value > q3 + fence_offset, "high"
    )
    return null_safe_join(
        counts_df, broadcast_if_small(box_stats_df), ["series"], "inner"
    ).withColumn("side", side)


def approx_percentiles(values_df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute one ``estimate`` per series and ``pct`` in a single pass, using mergeable sketches.

    Sketches are merged per salt bucket, and each bucket is summarized by evenly spaced quantiles.
    The combined rank error of both steps is at most 0.035%.
    """
    midpoints = ", ".join(
        f"{(k + 0.5) / _POINTS_PER_PART}D" for k in range(_POINTS_PER_PART)
    )
    sketch = percentile_approx("value", expr(f"array({midpoints})"), RANK_ACCURACY)
    points_df = (
        values_df.select("series", "value", sketch_salt())
        .groupBy("series", "part")
        .agg(count("value").alias("n"), sketch.alias("points"))
        .select("series", "n", explode("points").alias("value"))
    )
    # Each window partition holds a bounded number of points, regardless of input size.
    window = Window.partitionBy("series")
    cumulative_pct = (
        F.sum("n").over(window.orderBy("value")) / F.sum("n").over(window) * 100
    )
    percentile_aggs = [
        F.min(when(col("reached") >= pct, col("value"))) for pct in percentiles
    ]
    estimates = arrays_zip(lit(list(percentiles)).alias("pct"), col("estimate"))
    return (
        points_df.withColumn("reached", cumulative_pct)
        .groupBy("series")
        .agg(
            call_function("div", F.sum("n"), lit(_POINTS_PER_PART)).alias("n_values"),
            array(*percentile_aggs).alias("estimate"),
        )
        .select("series", "n_values", inline(estimates))
        .select("series", "pct", "n_values", "estimate")
    )
