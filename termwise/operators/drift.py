"""Feature drift in the validation and test sets relative to the training set."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from termwise.columns import TEST, TRAIN, VALID
from termwise.functions.numbers import round_half_even
from termwise.operators.encoding import UNSEEN_CODE
from termwise.operators.shapes import (
    melt,
    alias_columns,
    create_local_table,
    union_tables,
)
from termwise.operators.splits import in_set
from termwise.workspace import materialize

# Numeric features are compared at this many training quantiles, which approximates the
# Kolmogorov-Smirnov statistic to within 1.2 / GRID_POINTS.
GRID_POINTS = 400
# Values that agree to this many decimals are treated as equal.
DECIMALS = 6

_SET_TYPES = (TRAIN, VALID, TEST)


def input_drift(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Return exact counts and a ``distance`` from TRAIN for each feature in VALID and TEST.

    Numeric features use the Kolmogorov-Smirnov statistic over non-null values. Encoded categorical
    features use the total variation distance. The distance is null if either set has no values.
    Only per-bin counts are shuffled.
    """
    features = [*numeric, *categorical]
    bins = melt(
        _bin_numeric_inputs(df, numeric, categorical),
        features,
        "feature",
        "bin",
        ["set_type"],
    )
    # Include every feature in the output, even if the DataFrame is empty.
    keys_df = create_local_table(
        df.sparkSession, [(name,) for name in features], "feature string"
    )
    counts = materialize(
        union_tables([bins, keys_df])
        .groupBy("feature", "bin")
        .agg(*(count_if(in_set(split)).alias(split) for split in _SET_TYPES))
    )
    is_null = col("bin").isNull()
    is_categorical = col("feature").isin(list(categorical))

    def count_where(split: str, condition: Column) -> Column:
        return F.sum(when(condition, col(split)).otherwise(0))

    # Each window partition holds only one feature's quantile bins or category codes.
    feature_window = Window.partitionBy("feature")

    def bin_proportion(split: str) -> Column:
        return when(
            ~is_null,
            try_divide(split, count_where(split, ~is_null).over(feature_window)),
        )

    def compute_drift(split: str) -> DataFrame:
        diffs = counts.withColumn(
            "surplus", bin_proportion(split) - bin_proportion(TRAIN)
        )
        diffs = diffs.withColumn(
            "gap", F.sum("surplus").over(feature_window.orderBy("bin"))
        )
        distance = when(is_categorical, F.sum(F.abs("surplus")) / 2).otherwise(
            F.max(F.abs("gap"))
        )
        metrics = {
            "n_rows": F.sum(split),
            "n_null": count_where(split, is_null),
            "train_rows": F.sum(TRAIN),
            "train_null": count_where(TRAIN, is_null),
            "n_unseen": when(
                is_categorical, count_where(split, col("bin") == UNSEEN_CODE)
            ),
            "distance": F.round(distance, DECIMALS),
        }
        return diffs.groupBy(lit(split).alias("set_type"), "feature").agg(
            *alias_columns(metrics)
        )

    return union_tables(map(compute_drift, (VALID, TEST)))


def _bin_numeric_inputs(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Bucketize numeric features, with one bin per grid point and one per interval in between."""
    rounded = {
        f"_{name}": round_half_even(col(name), DECIMALS) + 0.0 for name in numeric
    }
    rounded_df = df.select("set_type", *categorical, *alias_columns(rounded))
    probs = np.linspace(0, 1, GRID_POINTS + 1).tolist()
    grids = rounded_df.filter(in_set(TRAIN)).approxQuantile(
        list(rounded), probs, 0.1 / GRID_POINTS
    )
    bin_edges = [
        np.unique([-np.inf, 0.0, *grid, *np.nextafter(grid, np.inf), np.inf]).tolist()
        for grid in grids
    ]
    bucketizer = Bucketizer(
        splitsArray=bin_edges, inputCols=list(rounded), outputCols=list(numeric)
    )
    return bucketizer.transform(rounded_df)
