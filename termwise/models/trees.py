"""Node-level representation of fitted trees, used for feature importances and explanations."""

import json
import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termwise.workspace import new_scratch_folder

# Pickle the Node class by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# After the first tree, MLlib fits the squared-error gradient: the residual times this factor.
GRADIENT_SCALE = 2

_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: long, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


class Node(NamedTuple):
    """A decision tree node.

    Attributes:
        value: The node's contribution to the prediction if it is a leaf.
        n_rows: The weighted count of training rows that reached the node.
        children: The left and right child IDs; empty for a leaf.
        slot: The index of the split feature.
        n_categories: The cardinality of the split feature if it is nominal, otherwise -1.
        left_values: The categories routed left, or a single inclusive upper threshold.
        error_reduction: The reduction in the model's squared error on those rows from the split.
    """

    value: float
    n_rows: float
    children: tuple[int, ...]
    slot: int
    n_categories: int
    left_values: Sequence[float]
    error_reduction: float

    @property
    def is_category(self) -> bool:
        """Whether the node splits on an unordered categorical feature."""
        return self.n_categories >= 0

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values routed left. Unseen codes follow the larger category set."""
        if not self.is_category:
            return values <= self.left_values[0]
        is_unseen = (values < 0) | (values >= self.n_categories)
        left_is_larger = len(self.left_values) > self.n_categories // 2
        return np.isin(values, self.left_values) | (is_unseen & left_is_larger)


Tree = Mapping[int, Node]


def read_trees(spark: SparkSession, model: GBTRegressionModel) -> list[Tree]:
    """Return each tree's nodes keyed by ID (root is 0). PySpark only exposes them in a saved model.

    The number of nodes collected depends on the tree count and depth, not on the data size.
    """
    with new_scratch_folder(spark) as path:
        model.write().save(path)
    weights = model.treeWeights
    trees: list[dict[int, Node]] = [{} for _ in weights]
    for node in (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    ):
        weight = weights[node.treeID]
        n_rows = node.impurityStats[0]
        is_split = node.leftChild >= 0
        scale = GRADIENT_SCALE if node.treeID else 1
        step = weight * scale
        # An effective step size s achieves a fraction s * (2 - s) of the full error reduction.
        reduction = n_rows * node.gain / scale**2 * step * (2 - step)
        trees[node.treeID][node.id] = Node(
            value=node.prediction * weight,
            n_rows=n_rows,
            children=(node.leftChild, node.rightChild) if is_split else (),
            slot=node.split.featureIndex,
            n_categories=node.split.numCategories,
            left_values=node.split.leftCategoriesOrThreshold,
            error_reduction=reduction if is_split else 0.0,
        )
    return trees


def to_gbt_model(
    spark: SparkSession, trees: Sequence[Tree], regressor: GBTRegressor, n_features: int
) -> GBTRegressionModel:
    """Build a model from the trees and the regressor's params; the inverse of :func:`read_trees`.

    Nodes store their weighted count in place of the raw row count, and NaN for their variance.
    """
    weights = [1.0] + [regressor.getStepSize()] * (len(trees) - 1)
    gbt_params = {
        p.name: regressor.getOrDefault(p)
        for p in regressor.params
        if regressor.isSet(p)
    }

    def create_df(rows: Sequence[dict], schema: str) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema)).coalesce(
            1
        )

    def build_metadata(name: str, params: Mapping[str, object], **sizes: int) -> str:
        header = {"uid": regressor.uid, "timestamp": 0, "sparkVersion": spark.version}
        class_name = f"org.apache.spark.ml.regression.{name}RegressionModel"
        param_maps = {"paramMap": params, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps({"class": class_name, **header, **param_maps, **sizes})

    model_metadata = build_metadata(
        "GBT", gbt_params, numFeatures=n_features, numTrees=len(trees)
    )
    tree_metadata = build_metadata("DecisionTree", {})
    tree_rows = [
        {"_1": i, "_2": tree_metadata, "_3": weight} for i, weight in enumerate(weights)
    ]
    node_rows = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, (tree, weight) in enumerate(zip(trees, weights))
        for node in _serialize_nodes(tree, weight, GRADIENT_SCALE if tree_id else 1)
    ]
    with new_scratch_folder(spark) as path:
        create_df([{"value": model_metadata}], "value string").write.text(
            f"{path}/metadata"
        )
        create_df(tree_rows, "_1 int, _2 string, _3 double").write.parquet(
            f"{path}/treesMetadata"
        )
        create_df(node_rows, _SAVED_NODES_SCHEMA).write.parquet(f"{path}/data")
    return GBTRegressionModel.load(path)


def _serialize_nodes(tree: Tree, weight: float, scale: int) -> Iterator[dict]:
    def preorder(node_id: int) -> Iterator[int]:
        yield node_id
        for child in tree[node_id].children:
            yield from preorder(child)

    id_map = {node_id: new_id for new_id, node_id in enumerate(preorder(0))}
    step = weight * scale
    for node_id, new_id in id_map.items():
        node = tree[node_id]
        prediction = node.value / weight
        reduction = node.error_reduction
        left, right = [id_map[child] for child in node.children] or (-1, -1)
        gain = reduction and reduction * scale**2 / (node.n_rows * step * (2 - step))
        yield {
            "id": new_id,
            "prediction": prediction,
            "impurity": math.nan,
            "impurityStats": [node.n_rows, node.n_rows * prediction, math.nan],
            "rawCount": round(node.n_rows),
            "gain": gain if node.children else -1.0,
            "leftChild": left,
            "rightChild": right,
            "split": (node.slot, node.left_values, node.n_categories),
        }


def gain_importances(trees: Sequence[Tree], n_features: int) -> list[float]:
    """Return each feature's share of the total error reduction, or zeros if there are no splits.

    MLlib's built-in importances use the gains of later trees before shrinkage is applied, which
    lets the noise those trees fit outweigh the first tree.
    """
    reductions = [0.0] * n_features
    for tree in trees:
        for _, node in sorted(tree.items()):
            if node.children:
                reductions[node.slot] += node.error_reduction
    total = sum(reductions) or 1.0
    return [reduction / total for reduction in reductions]
