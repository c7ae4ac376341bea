"""Externally trained boosted trees, loaded from tables with their features and category codes."""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, desc, least, lit, struct

from termwise.columns import CATEGORIES, require_columns
from termwise.functions.credits import clamp_rate
from termwise.models.inputs import NUMERIC_INPUTS, ModelInputs
from termwise.operators.encoding import CODES_SCHEMA, code_name
from termwise.operators.shapes import create_local_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A leaf index, or a split: (feature index, threshold, nulls go left, left child, right child).
Branch = int | tuple[int, float, bool, "Branch", "Branch"]
# A tree's root node and its weighted leaf values.
Tree = tuple[Branch, np.ndarray]

# Per-batch memory limit for caching the results of splits shared by multiple trees.
_OUTCOME_BYTES = 64 * 1024 * 1024


class MalformedModelError(ValueError):
    """Raised when the tables do not contain a valid model for scoring."""


@dataclass(frozen=True)
class ImportedModel:
    """A validated model. Its size depends on its trees and codes, not on the rows scored."""

    model_id: int
    base_value: float
    inputs: ModelInputs
    trees: Sequence[Tree]

    @classmethod
    def newest(cls, models_df: DataFrame, trees_df: DataFrame) -> "ImportedModel":
        """Load the highest-ID model from tables like ``SAVED_MODELS`` and ``SAVED_TREES``."""
        model = models_df.orderBy(desc("model_id")).first()
        if model is None or None in model:
            raise MalformedModelError(
                "There is no saved model, or the newest is incomplete"
            )
        categorical_cols = [
            name for name in CATEGORIES if code_name(name) in model.inputs
        ]
        numeric_cols = [name for name in NUMERIC_INPUTS if name in model.inputs]
        codes = {tuple(code or (None,)) for code in model.codes}
        if any(None in code for code in codes) or len(
            {code[:2] for code in codes}
        ) < len(codes):
            raise MalformedModelError(
                f"Model {model.model_id} has missing or conflicting codes"
            )
        codes_df = create_local_table(
            models_df.sparkSession, sorted(codes), CODES_SCHEMA
        )
        inputs = ModelInputs(numeric_cols, categorical_cols, codes_df)
        if unknown := [name for name in model.inputs if name not in inputs.names]:
            raise MalformedModelError(
                f"Model {model.model_id} has the unknown inputs {unknown}"
            )

        rows = (
            trees_df.filter(col("model_id") == model.model_id)
            .orderBy("tree_id")
            .collect()
        )
        if not rows:
            raise MalformedModelError(f"Model {model.model_id} has no trees")
        slots = [inputs.names.index(name) for name in model.inputs]
        return cls(
            model.model_id,
            model.base_value,
            inputs,
            [_tree(row, slots) for row in rows],
        )

    def scorer(self) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
        """Return an executor-side function from feature arrays (NaN for null) to raw outputs."""
        return partial(_predict_raw, self.base_value, self.trees)

    def transform(self, encoded_df: DataFrame) -> DataFrame:
        """Add the unclamped output as ``prediction``, as an MLlib model would."""
        names, score = self.inputs.names, self.scorer()
        require_columns(
            encoded_df.columns, names, f"The input of model {self.model_id}"
        )

        @arrow_udf("double")
        def predict(batch: pa.Array) -> pa.Array:
            by_slot = [
                column.to_numpy(zero_copy_only=False) for column in batch.flatten()
            ]
            return pa.array(score(by_slot))

        features = struct(*(col(name).cast("double").alias(name) for name in names))
        # Mark the UDF nondeterministic so a filter on its output does not evaluate it twice.
        return encoded_df.withColumn(
            "prediction", predict.asNondeterministic()(features)
        )

    def forecast(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``model_id``, ``raw_output``, ``pred_rate`` and ``pred_completed``."""
        rate = clamp_rate(col("raw_output"))
        registered = col("registered")
        forecast_cols = {
            "model_id": lit(self.model_id).cast("long"),
            "pred_rate": rate,
            "pred_completed": least(rate * registered, registered),
        }
        scored_df = self.transform(encoded_df).withColumnRenamed(
            "prediction", "raw_output"
        )
        return scored_df.withColumns(forecast_cols)


def _tree(row: Row, slots: Sequence[int]) -> Tree:
    """Parse a tree from its root, raising ``MalformedModelError`` if any path is invalid."""
    unvisited = {node.node: node for node in row.nodes or () if node is not None}
    leaf_values: list[float] = []

    def require(condition: bool, message: str) -> None:
        if not condition:
            raise MalformedModelError(
                f"Tree {row.tree_id} of model {row.model_id}: {message}"
            )

    def parse_node(node_id: int | None) -> Branch:
        require(node_id in unvisited, f"node {node_id} is missing, or is reached twice")
        node = unvisited.pop(node_id)
        if node.left_node is None and node.right_node is None:
            leaf_value = (
                math.nan
                if None in (node.value, row.weight)
                else node.value * row.weight
            )
            require(
                math.isfinite(leaf_value),
                f"leaf {node_id} has no finite value or weight",
            )
            leaf_values.append(leaf_value)
            return len(leaf_values) - 1
        require(
            node.input in range(len(slots)),
            f"node {node_id} splits on no input of the model",
        )
        has_threshold = node.threshold is not None and not math.isnan(node.threshold)
        require(has_threshold, f"node {node_id} lacks its threshold")
        require(
            node.missing_left is not None, f"node {node_id} lacks its side for nulls"
        )
        children = parse_node(node.left_node), parse_node(node.right_node)
        return slots[node.input], node.threshold, node.missing_left, *children

    require(len(unvisited) == len(row.nodes or ()), "a node is null or comes twice")
    return parse_node(0), np.array(leaf_values)


def _predict_raw(
    base_value: float, trees: Sequence[Tree], by_slot: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute raw outputs by splitting row bitmaps at each node, faster than per-row traversal."""
    predictions = np.full(len(by_slot[0]), base_value)
    all_rows = np.packbits(np.ones(len(predictions), bool))

    @lru_cache(_OUTCOME_BYTES // max(len(all_rows), 1))
    def get_right_mask(slot: int, threshold: float, missing_left: bool) -> np.ndarray:
        # Nulls are represented as NaN, so both comparisons are false for them.
        if missing_left:
            return np.packbits(by_slot[slot] > threshold)
        return ~np.packbits(by_slot[slot] <= threshold)

    for root, leaf_values in trees:
        # One bitmap per bit of the leaf index, marking the rows whose leaf has that bit set.
        bit_planes = [
            np.zeros_like(all_rows) for _ in range((len(leaf_values) - 1).bit_length())
        ]
        for leaf_index, row_mask in _route_rows_to_leaves(
            root, all_rows, get_right_mask
        ):
            for bit, bit_plane in enumerate(bit_planes):
                if leaf_index >> bit & 1:
                    bit_plane |= row_mask
        leaf_indices = np.zeros(len(predictions), np.min_scalar_type(len(leaf_values)))
        for bit_plane in reversed(bit_planes):
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(bit_plane, count=len(predictions))
        predictions += leaf_values.take(leaf_indices, mode="wrap")
    return predictions


def _route_rows_to_leaves(
    root: Branch, row_mask: np.ndarray, get_right_mask: Callable[..., np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    stack = [(root, row_mask)]
    while stack:
        node, row_mask = stack.pop()
        if isinstance(node, int):
            yield node, row_mask
        else:
            slot, threshold, missing_left, left, right = node
            right_mask = row_mask & get_right_mask(slot, threshold, missing_left)
            stack += (left, row_mask ^ right_mask), (right, right_mask)
