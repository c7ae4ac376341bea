"""Aggregations for distribution charts: histograms, density curves and count grids."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from termwise.operators.joins import broadcast_if_small, null_safe_join
from termwise.operators.quantiles import summarize_counts
from termwise.operators.shapes import create_local_table
from termwise.workspace import materialize

CURVE_POINTS = 500
# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


def histograms(counts: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms from value counts, with the given number of bins per series.

    Bins span the min to the max value, empty bins are kept, and the last bin includes its upper
    edge. A constant series gets a range of 1. ``density`` normalizes each series to unit area.
    """
    value = col("value")
    n_bins = col("n_bins")
    bin_idx = col("bin")
    low = col("low")
    span = col("high") - col("low")
    valid_df = counts.filter(value.isNotNull())
    padding = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = valid_df.groupBy("series").agg(
        (F.min(value) - padding).alias("low"),
        (F.max(value) + padding).alias("high"),
        F.sum("n").alias("total"),
    )
    n_bins_df = create_local_table(
        counts.sparkSession, bins.items(), "series string, n_bins int"
    )
    ranges = ranges.join(n_bins_df, "series")

    value_bin = least(floor((value - low) / span * n_bins).cast("int"), n_bins - 1)
    # Safe to broadcast: there is at most one row per entry in ``bins``.
    binned = (
        valid_df.join(broadcast(ranges), "series")
        .withColumn("bin", value_bin)
        .drop("value")
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), n_bins - 1)))
    return (
        binned.unionByName(all_bins.withColumn("n", lit(0)))
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("n").alias("n_values"))
        .select(
            "series",
            "bin",
            (low + bin_idx * span / n_bins).alias("bin_start"),
            (low + (bin_idx + 1) * span / n_bins).alias("bin_end"),
            "n_values",
            try_divide("n_values", col("total") * (span / n_bins)).alias("density"),
        )
    )


def fixed_width_bin(value: Column, bins_per_unit: int = 1) -> Column:
    """Return the index of the fixed-width bin containing the value; bin 0 starts at 0."""
    return floor(value * bins_per_unit)


def density_curves(counts: DataFrame, points: int = CURVE_POINTS) -> DataFrame:
    """Compute a Gaussian KDE per series from value counts, on a uniform grid over its range.

    The bandwidth follows Scott's rule. Each distinct value contributes to the grid points within
    the kernel cutoff, with partial aggregation before the shuffle. Constant series are omitted.
    """
    value = col("value")
    bandwidth = col("bandwidth")
    point_idx = col("point_no")
    low = col("min_value")
    span = col("max_value") - col("min_value")
    max_idx = points - 1
    scotts_rule = col("std_sample") * F.pow("n_values", -1 / 5)
    stats = materialize(
        summarize_counts(counts)
        .select(
            "series",
            "n_values",
            "min_value",
            "max_value",
            scotts_rule.alias("bandwidth"),
        )
        .filter((span > 0) & (bandwidth > 0))
    )

    x = low + point_idx * span / max_idx
    radius = _KERNEL_CUTOFF * bandwidth
    start_idx = greatest(floor((value - radius - low) / span * max_idx), lit(0))
    end_idx = least(ceil((value + radius - low) / span * max_idx), lit(max_idx))
    kernel = col("n") * exp(-F.pow((x - value) / bandwidth, 2) / 2)
    weights = (
        null_safe_join(
            counts.filter(value.isNotNull()),
            broadcast_if_small(stats),
            ["series"],
            "inner",
        )
        .withColumn("point_no", explode(sequence(start_idx, end_idx)))
        .select(*stats.columns, "point_no", kernel.alias("weight"))
    )
    all_points = stats.withColumn("point_no", explode(sequence(lit(0), lit(max_idx))))
    density = F.sum("weight") / (col("n_values") * bandwidth * math.sqrt(2 * math.pi))
    return (
        weights.unionByName(all_points.withColumn("weight", lit(0.0)))
        .groupBy(*stats.columns, "point_no")
        .agg(density.alias("density"))
        .select("series", point_idx.cast("int"), x.alias("x"), "density", "n_values")
    )
