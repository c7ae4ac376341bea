"""Exact Shapley values of boosted trees (path-dependent TreeSHAP, Lundberg et al. 2020).

The value of a feature coalition is the expected output when splits on all other features follow
both branches, weighted by training row counts. Rows are explained independently, in Arrow batches.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
)

from termwise.functions.statistics import pearson
from termwise.models.inputs import ModelInputs
from termwise.models.trees import Tree, read_trees
from termwise.operators.sequences import rank_rows

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-task memory limit for caching leaf lookup tables across batches.
TABLE_BYTES = 256 * 1024 * 1024


def compute_contributions(
    encoded_df: DataFrame,
    model: GBTRegressionModel,
    inputs: ModelInputs,
    key_cols: Sequence[str],
) -> DataFrame:
    """Return one contribution per row and feature.

    A row's contributions plus ``base_value`` sum to ``raw_output``.
    """
    trees = read_trees(encoded_df.sparkSession, model)
    contributions_df = model.transform(inputs.assemble(encoded_df)).select(
        *key_cols,
        lit(inputs.names).alias("feature"),
        array(*inputs.names).cast("array<double>").alias("feature_value"),
        _shapley_values(trees, inputs.values()).alias("contribution"),
        col("prediction").alias("raw_output"),
    )
    base_value = lit(sum(map(_expected_value, trees))).alias("base_value")
    exploded_features = inline(arrays_zip("feature", "feature_value", "contribution"))
    return contributions_df.select(
        *key_cols, exploded_features, base_value, "raw_output"
    )


def summarize_contributions(contributions_df: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution and report the direction of their effect."""
    contribution = col("contribution")
    summary_df = contributions_df.groupBy("feature").agg(
        count("*").alias("n_rows"),
        avg(F.abs(contribution)).alias("mean_abs_contribution"),
        avg(contribution).alias("mean_contribution"),
        pearson(col("feature_value"), contribution).alias("value_correlation"),
    )
    return rank_rows(
        summary_df, [desc("mean_abs_contribution"), "feature"], "feature_rank"
    )


def _expected_value(tree: Tree) -> float:
    leaves = [node for node in tree.values() if not node.children]
    if len(leaves) == 1:
        return leaves[0].value
    return sum(leaf.value * leaf.n_rows for leaf in leaves) / tree[0].n_rows


def _shapley_values(trees: Sequence[Tree], feature_cols: Sequence[Column]) -> Column:
    """Return each row's Shapley values as an array column.

    The trees are shipped in the task closure; their size does not grow with the data.
    """
    n_features = len(feature_cols)

    @arrow_udf("array<double>")
    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        explainer = TreeExplainer(trees)
        for batch in batches:
            by_slot = np.ascontiguousarray(
                batch.flatten().to_numpy().reshape(-1, n_features).T
            )
            offsets = np.arange(0, by_slot.size + 1, n_features, dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, explainer(by_slot).T.ravel())

    return explain(array(*feature_cols))


class TreeExplainer:
    """Compute Shapley values for batches of shape ``(n_features, n_samples)``.

    A leaf's contribution depends only on which features fail the splits on its path, so it is read
    from a lookup table indexed by that bitmask. Tables are cached up to ``TABLE_BYTES``.
    """

    def __init__(self, trees: Sequence[Tree]) -> None:
        self._trees = trees
        self._tables: dict[int, np.ndarray] = {}
        self._spare_bytes = TABLE_BYTES
        self._quadrature = cache(np.polynomial.legendre.leggauss)

    def __call__(self, by_slot: np.ndarray) -> np.ndarray:
        shap_values = np.zeros_like(by_slot)
        buffer = np.empty(by_slot.shape[1])
        leaves = (leaf for tree in self._trees for leaf in _leaves(tree, by_slot))
        for leaf_index, (leaf_value, fractions, masks) in enumerate(leaves):
            table, indices = self._table(
                leaf_index, leaf_value, list(fractions.values()), masks
            )
            for slot, contributions in zip(fractions, table):
                shap_values[slot] += contributions.take(
                    indices, out=buffer, mode="wrap"
                )
        return shap_values

    def _table(
        self,
        leaf_index: int,
        leaf_value: float,
        fractions: Sequence[float],
        masks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        if leaf_index in self._tables:
            return self._tables[leaf_index], masks.astype(np.intp)
        if 2 ** len(fractions) > len(masks):
            unique_masks, indices = np.unique(masks, return_inverse=True)
            return self._leaf_values(leaf_value, fractions, unique_masks), indices
        table = self._leaf_values(leaf_value, fractions, np.arange(2 ** len(fractions)))
        if table.nbytes <= self._spare_bytes:
            self._tables[leaf_index] = table
            self._spare_bytes -= table.nbytes
        return table, masks.astype(np.intp)

    def _leaf_values(
        self, leaf_value: float, fractions: Sequence[float], masks: np.ndarray
    ) -> np.ndarray:
        """Compute one leaf's Shapley contributions for each path feature and bitmask.

        The leaf's value function is a product with one factor per feature: 0 or 1 if the feature
        is in the coalition, otherwise its fraction of training rows. The Shapley value of such a
        product is the integral of its derivative along the diagonal (Owen 1972), a polynomial
        that Gauss-Legendre quadrature integrates exactly.
        """
        fraction = np.array(fractions)[:, None]
        delta = 1 - ((masks >> np.arange(len(fractions))[:, None]) & 1) - fraction
        points, weights = self._quadrature((len(fractions) + 1) // 2)
        factors = fraction + delta * (points[:, None, None] + 1) / 2
        other_factors = factors.prod(axis=1, keepdims=True) / factors
        return (
            leaf_value
            * delta
            * (other_factors * weights[:, None, None]).sum(axis=0)
            / 2
        )


def _leaves(
    tree: Tree, by_slot: np.ndarray
) -> Iterator[tuple[float, dict[int, float], np.ndarray]]:
    """Traverse a tree and describe the path to each leaf.

    Yields the leaf value; for each feature on the path, the fraction of training rows that satisfy
    its splits; and for each row, a bitmask of the features whose splits the row does not satisfy.
    """
    stack = [(tree[0], {}, np.zeros(by_slot.shape[1], dtype=np.int32))]
    while stack:
        node, fractions, masks = stack.pop()
        if not node.children:
            if fractions:
                yield node.value, fractions, masks
            continue
        feature_bit = np.int32(1 << [*fractions, node.slot].index(node.slot))
        left_bits = node.goes_left(by_slot[node.slot]) * feature_bit
        for child_id, mismatch_bits in zip(
            node.children, (left_bits ^ feature_bit, left_bits)
        ):
            child = tree[child_id]
            path = {
                **fractions,
                node.slot: fractions.get(node.slot, 1.0) * child.n_rows / node.n_rows,
            }
            stack.append((child, path, masks | mismatch_bits))
