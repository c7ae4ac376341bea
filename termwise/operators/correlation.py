"""Correlation, covariance and principal component analysis of numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, regr_count

from termwise.functions.statistics import pearson, has_multiple_values
from termwise.operators.shapes import melt, create_local_table, union_tables

EXPLAINED_VARIANCE_THRESHOLD = 0.9
# Loading magnitudes equal to this many decimals count as ties when choosing a component's sign.
_LOADING_DECIMALS = 10
_PAIR_SCHEMA = "column_x string, column_y string"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair on pairwise-complete rows."""
    melted_df = melt(df, columns, "column_x", "x", keep=columns)
    pairs = melt(melted_df, columns, "column_y", "y", keep=["column_x", "x"])
    keys_df = create_local_table(
        df.sparkSession, product(columns, repeat=2), _PAIR_SCHEMA
    )
    return _correlate(pairs, keys_df)


def correlations_with(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Compute each feature's Pearson correlation with the target on pairwise-complete rows."""
    feature_cols = {name: col(name).cast("double") for name in features}
    pairs = melt(
        df.withColumn("y", col(target)), feature_cols, "feature", "x", keep=["y"]
    )
    return _correlate(
        pairs, create_local_table(df.sparkSession, zip(features), "feature string")
    )


def _correlate(pairs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Correlate ``x`` and ``y`` for each group key in ``keys_df``, including keys with no pairs."""
    x, y = col("x"), col("y")
    groups = union_tables([pairs, keys_df]).groupBy(*keys_df.columns)
    return groups.agg(
        regr_count(x, y).alias("n_rows"), pearson(x, y).alias("correlation")
    )


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance matrix of a small set of columns.

    Its size depends only on the number of columns, and these statistics are sufficient for
    standardization and PCA.
    """

    columns: Sequence[str]
    n_rows: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments in a single pass. The columns must not contain nulls."""
        pairs = combinations_with_replacement(columns, 2)
        n_rows, means, is_varying, upper_triangle = df.agg(
            count("*"),
            array(*map(avg, columns)),
            array(*(has_multiple_values(col(name)) for name in columns)),
            array(*(covar_pop(x, y) for x, y in pairs)),
        ).first()
        covariances = np.zeros((len(columns), len(columns)))
        if n_rows == 0:
            return cls(columns, 0, np.zeros(len(columns)), covariances)
        row_idx, col_idx = np.triu_indices(len(columns))
        covariances[row_idx, col_idx] = covariances[col_idx, row_idx] = upper_triangle
        return cls(
            columns,
            n_rows,
            np.array(means),
            covariances * np.outer(is_varying, is_varying),
        )

    @property
    def scales(self) -> np.ndarray:
        """The inverse standard deviation of each column, or 0 for a constant column."""
        stddevs = np.sqrt(np.diag(self.covariances))
        return np.divide(1.0, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)

    @property
    def correlations(self) -> np.ndarray:
        """The correlation matrix, with 0 for any pair involving a constant column."""
        return np.clip(self.covariances * np.outer(self.scales, self.scales), -1.0, 1.0)

    def z_scores(self) -> dict[str, Column]:
        """Standardize each column to zero mean and unit population variance as ``z_<column>``."""
        return {
            f"z_{name}": (col(name) - mean) * scale
            for name, mean, scale in zip(
                self.columns, self.means.tolist(), self.scales.tolist()
            )
        }

    def covariance_table(self, spark: SparkSession) -> DataFrame:
        """Return the mean, sample covariance and correlation for every ordered column pair."""
        n = self.n_rows
        scales = self.scales
        correlations = self.correlations
        rows = [
            (
                x,
                y,
                n,
                self.means[i] if n > 0 else None,
                self.covariances[i, j] * n / (n - 1) if n > 1 else None,
                correlations[i, j] if scales[i] and scales[j] else None,
            )
            for (i, x), (j, y) in product(enumerate(self.columns), repeat=2)
        ]
        stats_ddl = (
            "n_rows bigint, mean_x double, covariance double, correlation double"
        )
        return create_local_table(spark, rows, f"{_PAIR_SCHEMA}, {stats_ddl}")


@dataclass(frozen=True)
class Component:
    """A principal component of standardized columns."""

    variance_ratio: float
    cumulative_ratio: float
    kept: bool
    loadings: Sequence[float]


def principal_components(
    moments: Moments, threshold: float = EXPLAINED_VARIANCE_THRESHOLD
) -> list[Component]:
    """Return the components by descending variance, or an empty list if all columns are constant.

    The fewest components whose cumulative explained variance ratio exceeds ``threshold`` are
    marked as kept. Each sign is chosen so that the largest-magnitude loading is positive.
    """
    variances, eigenvectors = np.linalg.eigh(moments.correlations)
    variances = np.maximum(variances[::-1], 0.0)
    if variances.sum() == 0:
        return []
    components, explained = [], 0.0
    for ratio, eigenvector in zip(
        (variances / variances.sum()).tolist(), eigenvectors.T[::-1]
    ):
        max_idx = np.argmax(np.abs(eigenvector).round(_LOADING_DECIMALS))
        loadings = (eigenvector * np.sign(eigenvector[max_idx])).tolist()
        components.append(
            Component(ratio, explained + ratio, explained <= threshold, loadings)
        )
        explained += ratio
    return components


def component_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return one row per principal component, with a ``loading_`` column per input column."""
    rows = [
        (number, pc.variance_ratio, pc.cumulative_ratio, pc.kept, *pc.loadings)
        for number, pc in enumerate(principal_components(moments), start=1)
    ]
    component_ddl = (
        "component int, variance_ratio double, cumulative_ratio double, kept boolean"
    )
    loading_ddl = ", ".join(f"loading_{name} double" for name in moments.columns)
    return create_local_table(spark, rows, f"{component_ddl}, {loading_ddl}")


def component_scores(moments: Moments) -> dict[str, Column]:
    """Return the projection columns ``pc1``, ``pc2``, ...; null for discarded components."""
    z_scores = moments.z_scores().values()
    scores = {
        f"pc{k + 1}": lit(None).cast("double") for k in range(len(moments.columns))
    }
    for name, pc in zip(list(scores), principal_components(moments)):
        if pc.kept:
            scores[name] = sum(z * loading for z, loading in zip(z_scores, pc.loadings))
    return scores
