"""Histogram-based gradient boosting for training sets too large to cache as one object per row.

The algorithm follows MLlib: features are binned, and each pass grows a tree by one level by
aggregating residuals per node and bin. Unlike in MLlib, a feature value typically takes one byte,
and all fits share one cached copy of the data without caching anything themselves. Rows are
sampled by key and residuals are quantized so that sums are exact, which makes a fit independent
of partitioning.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from termwise.columns import LABEL, ROW_KEY
from termwise.concurrency import RequestBatcher
from termwise.models.settings import TreeSettings
from termwise.models.trees import Node, Tree
from termwise.workspace import temporary_tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 100_000
# Rows are shuffled in chunks of this size, then coalesced into blocks.
PIECE_ROWS = 1_000
PARTITION_ROWS = 4_000_000
# Residual checkpoint interval, in trees. Each pass reapplies the trees since the last checkpoint.
UNSTORED_TREES = 12

_QUANTIZATION_SCALE = 2.0**20
# Up to this many thresholds, comparing against all of them is faster than binary search.
_COMPARED_THRESHOLDS = 64
# Up to this depth, evaluating every split for all rows is faster than per-row traversal.
_COMPARED_LEVELS = 5
# Features share a joint histogram as long as it has at most this many cells.
_JOINT_CELLS = 2**14
# Above this many partial sums per fit, reduce them with a shuffle before collecting.
_UNSHUFFLED_SUMS = 200_000
_HELD_BYTES = 160 * 1024 * 1024


class Bins(NamedTuple):
    """Ascending bin thresholds per feature, and the indices of unordered categorical features."""

    thresholds: Sequence[np.ndarray]
    unordered: Sequence[int] = ()

    @property
    def sizes(self) -> list[int]:
        """The number of bins per feature."""
        return [len(edges) + 1 for edges in self.thresholds]

    @property
    def kind(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(max(self.sizes))


@dataclass(frozen=True)
class PackedRows:
    """Training rows packed into blocks, with one serialized array per column.

    Concurrent fits share scans through ``passes`` until each checkpoints its own residuals.
    """

    blocks: DataFrame
    bins: Bins
    passes: RequestBatcher = field(default_factory=RequestBatcher, init=False)

    @cached_property
    def batches(self) -> RDD[pa.RecordBatch]:
        """The blocks as Arrow batches to cache. A cached DataFrame is reconverted on every pass."""
        return self.blocks.rdd.mapPartitions(_to_record_batches)


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer a task's output until its input is exhausted or the buffer reaches ``_HELD_BYTES``.

    Spark does not read output while it can still send input, so a full socket can stall the task.
    """
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _HELD_BYTES:
            yield from buffered
            buffered, n_bytes = [], 0
    yield from buffered


def _to_record_batches(rows: Iterable[Row]) -> Iterator[pa.RecordBatch]:
    return _buffer_batches(pa.RecordBatch.from_pylist([row.asDict()]) for row in rows)


def equal_frequency_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoint thresholds for roughly equal-frequency bins, or one bin per value if few."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    ranks = np.cumsum(counts)[:-1]
    bin_ends = [-1]
    n_binned = 0
    while len(bin_ends) < n_bins and (start := bin_ends[-1] + 1) < len(ranks):
        # A frequent value can overfill its bin, so base the target on the remaining rows and bins.
        target = n_binned + (counts.sum() - n_binned) / (n_bins + 1 - len(bin_ends))
        bin_ends.append(start + np.abs(ranks[start:] - target).argmin())
        n_binned = ranks[bin_ends[-1]]
    return midpoints[bin_ends[1:]]


def pack_rows(
    rows: DataFrame, n_rows: int, values: Sequence[Column], weight: Column, bins: Bins
) -> PackedRows:
    """Bin features before the shuffle, repartition evenly across cores and pack into blocks."""

    def to_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _buffer_batches(_bin_batch(batch, bins) for batch in batches)

    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _buffer_batches(_coalesce_chunks(_deserialize_blocks(batches, bins)))

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    # A single array column transfers to Python much faster than one column per value.
    numbers = F.array(
        *(value.cast("double") for value in (col(LABEL), weight, *values))
    )
    keyed_df = rows.select(xxhash64(*ROW_KEY).alias("key"), numbers.alias("numbers"))
    n_partitions = n_cores * math.ceil(n_rows / PARTITION_ROWS / n_cores)
    schema = "keys binary, residuals binary, bins binary, weights binary"
    repartitioned_df = keyed_df.mapInArrow(to_chunks, schema).repartition(
        n_partitions, "keys"
    )
    return PackedRows(repartitioned_df.mapInArrow(to_blocks, schema), bins)


def _bin_batch(batch: pa.RecordBatch, bins: Bins) -> pa.RecordBatch:
    keys = batch["key"].to_numpy()
    numbers = batch["numbers"].flatten().to_numpy(False)
    if not np.isfinite(numbers).all():
        raise ValueError("Labels, weights and inputs must be finite numbers")
    labels, weights, *values = numbers.reshape(len(batch), -1).T.copy()
    arrays = {
        "keys": keys.astype(np.uint32),
        "residuals": _quantize(labels),
        "bins": np.array(list(map(_bin_indices, bins.thresholds, values)), bins.kind),
        "weights": weights,
    }
    chunks = [
        _serialize_block(
            {
                name: array[..., start : start + PIECE_ROWS]
                for name, array in arrays.items()
            }
        )
        for start in range(0, len(batch), PIECE_ROWS)
    ]
    return pa.RecordBatch.from_pylist(chunks)


def _bin_indices(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    if len(thresholds) > _COMPARED_THRESHOLDS:
        return np.searchsorted(thresholds, values)
    return (values > thresholds[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)


def _coalesce_chunks(
    chunks: Iterable[dict[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    buffered, n_rows = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        n_rows += len(chunk["keys"])
        if n_rows >= BLOCK_ROWS:
            yield _build_block(buffered)
            buffered, n_rows = [], 0
    if buffered:
        yield _build_block(buffered)


def _build_block(chunks: Sequence[dict[str, np.ndarray]]) -> pa.RecordBatch:
    arrays = {name: np.hstack([chunk[name] for chunk in chunks]) for name in chunks[0]}
    return pa.RecordBatch.from_pylist([_serialize_block(arrays)])


def _serialize_block(block: dict[str, np.ndarray]) -> dict[str, bytes]:
    downcast = {
        name: _downcast_floats(block[name]) for name in ("residuals", "weights")
    }
    return {name: array.tobytes() for name, array in (block | downcast).items()}


def _downcast_floats(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest float dtype that represents all values exactly."""
    with np.errstate(over="ignore"):
        for dtype in (np.float16, np.float32):
            if np.array_equal(downcast := values.astype(dtype), values):
                return downcast
    return values


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch], bins: Bins
) -> Iterator[dict[str, np.ndarray]]:
    dtypes = {"keys": np.uint32, "bins": bins.kind}
    for batch in batches:
        for cells in zip(*batch.columns):
            buffers = {
                name: cell.as_buffer() for name, cell in zip(batch.schema.names, cells)
            }
            n_rows = len(np.frombuffer(buffers["keys"], dtypes["keys"]))
            block = {
                name: np.frombuffer(
                    buffer, dtypes.get(name, f"f{len(buffer) // n_rows}")
                )
                for name, buffer in buffers.items()
            }
            yield block | {"bins": block["bins"].reshape(len(bins.thresholds), -1)}


class _TreeLookup:
    """A tree as per-bin transition tables. Node IDs are in level order; a leaf maps to itself."""

    def __init__(self, tree: Tree, bins: Bins) -> None:
        transitions, depths = [], {0: 0}
        self.children = [node.children for node in tree.values()]
        self.last_left = {}
        # Pick a representative value for each bin.
        bin_values = [np.append(edges, np.inf) for edges in bins.thresholds]
        for feature in bins.unordered:
            bin_values[feature] = np.arange(len(bin_values[feature]))
        self.slots = np.array([max(node.slot, 0) for node in tree.values()])
        for (node_id, node), feature in zip(tree.items(), self.slots):
            depths.update(dict.fromkeys(node.children, depths[node_id] + 1))
            if node.children:
                goes_left = node.goes_left(bin_values[feature])
                transitions.append(np.where(goes_left, *node.children))
                if not node.is_category:
                    self.last_left[node_id] = int(goes_left.sum()) - 1
            else:
                transitions.append(np.full(len(bin_values[feature]), node_id))
        self.starts = np.cumsum([0, *map(len, transitions)])
        self.steps = np.concatenate(transitions).astype(np.min_scalar_type(len(tree)))
        self.depth = max(depths.values())
        self.values = _quantize(np.array([node.value for node in tree.values()]))

    def leaves(self, binned: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each row."""
        n_rows = binned.shape[1]
        node_ids = np.full(n_rows, self._reached(binned, 0, _COMPARED_LEVELS), np.intp)
        if self.depth <= _COMPARED_LEVELS:
            return node_ids
        feature_offsets = self.slots * n_rows
        row_indices = np.arange(n_rows)
        for _ in range(_COMPARED_LEVELS, self.depth):
            offsets = feature_offsets.take(node_ids, mode="wrap")
            offsets += row_indices
            bin_indices = binned.take(offsets, mode="wrap")
            self.starts.take(node_ids, mode="wrap", out=offsets)
            offsets += bin_indices
            node_ids[:] = self.steps.take(offsets, mode="wrap")
        return node_ids

    def _reached(
        self, binned: np.ndarray, node_id: int, levels: int
    ) -> np.ndarray | np.uint8:
        """Return each row's node after descending ``levels`` from ``node_id``. IDs fit a byte."""
        if not levels or not self.children[node_id]:
            return np.uint8(node_id)
        bin_indices = binned[self.slots[node_id]]
        children = self.children[node_id]
        if node_id in self.last_left:
            goes_right = bin_indices > self.last_left[node_id]
        else:
            transitions = self.steps[self.starts[node_id] : self.starts[node_id + 1]]
            goes_right = (transitions == children[1]).take(bin_indices, mode="wrap")
        left, right = (self._reached(binned, child, levels - 1) for child in children)
        return left + goes_right.view(np.uint8) * (right - left)


def _compute_residuals(
    residuals: np.ndarray, binned: np.ndarray, trees: Sequence[_TreeLookup]
) -> np.ndarray:
    updated = residuals.astype(float)
    for tree in trees:
        updated -= tree.values.take(tree.leaves(binned), mode="wrap")
    return updated


def grow_trees(packed: PackedRows, settings: TreeSettings) -> list[Tree]:
    """Run all boosting rounds. As in MLlib, no shrinkage is applied to the first tree."""
    rng = np.random.default_rng(settings.seed % 2**64)
    trees, pending_trees = [], []
    with ExitStack() as stack:
        stack.enter_context(packed.passes.joined())
        for _ in range(settings.n_trees):
            if len(pending_trees) == UNSTORED_TREES:
                # Release the previous checkpoint only after the new one has been written from it.
                with stack.pop_all():
                    materialize = stack.enter_context(
                        temporary_tables(packed.blocks.sparkSession)
                    )
                    packed = replace(
                        packed,
                        blocks=materialize(
                            _update_block_residuals(packed, pending_trees)
                        ),
                    )
                pending_trees = []
            learning_rate = settings.learning_rate if trees else 1.0
            trees.append(
                _grow_tree(packed, pending_trees, settings, learning_rate, rng)
            )
            pending_trees.append(_TreeLookup(trees[-1], packed.bins))
    return trees


def _update_block_residuals(
    packed: PackedRows, trees: Sequence[_TreeLookup]
) -> DataFrame:
    spark = packed.blocks.sparkSession
    bins = packed.bins

    def apply_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, bytes]]:
        for block in _deserialize_blocks(batches, bins):
            block["residuals"] = _compute_residuals(
                block["residuals"], block["bins"], trees
            )
            yield _serialize_block(block)

    return spark.createDataFrame(
        packed.batches.mapPartitions(apply_trees), packed.blocks.schema
    )


def _grow_tree(
    packed: PackedRows,
    pending_trees: Sequence[_TreeLookup],
    settings: TreeSettings,
    learning_rate: float,
    rng: np.random.Generator,
) -> Tree:
    """Grow one tree level-wise, using histogram subtraction for the larger child of each split."""
    bins = packed.bins
    n_features = len(packed.bins.sizes)
    salts = rng.integers(2**32, size=2, dtype=np.uint32)
    tree = {0: Node(0.0, 0.0, (), -1, -1, [], 0.0)}

    def request_histograms(node_ids: Sequence[int]) -> np.ndarray:
        lookup = _TreeLookup(tree, bins)
        request = _TreeLevel(
            pending_trees,
            lookup,
            node_ids,
            salts,
            settings.row_share,
            settings.weighted,
        )
        return packed.passes.ask(request, partial(_build_histograms, packed))

    def make_leaf(stats: np.ndarray) -> Node:
        total, weight, _ = stats.tolist()
        return Node(
            learning_rate * total / weight if weight else 0.0,
            weight,
            (),
            -1,
            -1,
            [],
            0.0,
        )

    level = {0: request_histograms([0])[0]}
    tree[0] = make_leaf(level[0][: bins.sizes[0]].sum(axis=0))
    for depth in range(1, settings.max_depth + 1):
        siblings = {}
        for node_id, histogram in level.items():
            features = np.sort(
                rng.permutation(n_features)[
                    : math.ceil(settings.input_share * n_features)
                ]
            )
            if split := _find_best_split(
                histogram, bins, features.tolist(), settings.min_leaf
            ):
                children = (len(tree), len(tree) + 1)
                tree.update(zip(children, map(make_leaf, (split.left, split.right))))
                tree[node_id] = tree[node_id]._replace(
                    children=children,
                    slot=split.slot,
                    n_categories=(
                        bins.sizes[split.slot] if split.slot in bins.unordered else -1
                    ),
                    left_values=split.left_values,
                    error_reduction=split.gain * learning_rate * (2 - learning_rate),
                )
                siblings[node_id] = (
                    children if split.left[2] <= split.right[2] else children[::-1]
                )
        if not siblings or depth == settings.max_depth:
            break
        parent_histograms, level = level, {}
        child_histograms = request_histograms(
            [smaller for smaller, _ in siblings.values()]
        )
        for (parent, (smaller, larger)), histogram in zip(
            siblings.items(), child_histograms
        ):
            level |= {smaller: histogram, larger: parent_histograms[parent] - histogram}
    return tree


class _TreeLevel(NamedTuple):
    """A histogram request for nodes at one tree level, with row sampling and weighting options."""

    earlier: Sequence[_TreeLookup]
    growing: _TreeLookup
    nodes: Sequence[int]
    salts: np.ndarray
    row_share: float
    weighted: bool


class _HistogramAccumulator:
    """Accumulates one task's partial histograms for a tree level."""

    def __init__(self, level: _TreeLevel, sizes: Sequence[int]) -> None:
        n_nodes = len(level.nodes)
        self._level = level
        self._runs = _group_inputs(sizes, n_nodes)
        self._places = np.full(
            len(level.growing.slots), n_nodes, np.min_scalar_type(n_nodes)
        )
        self._places[level.nodes] = np.arange(n_nodes)
        # Pack residual and weight into a complex number to accumulate both in one operation.
        self._totals = [
            np.zeros((n_nodes, *sizes[group]), complex) for group in self._runs
        ]
        self._counts = [np.zeros(total.shape) for total in self._totals]

    def add(self, block: dict[str, np.ndarray]) -> None:
        """Accumulate the block's sampled rows that fall into one of the requested nodes."""
        level = self._level
        node_indices = self._places.take(
            level.growing.leaves(block["bins"]), mode="wrap"
        )
        is_sampled = _subsample_mask(block["keys"], level.salts, level.row_share)
        rows = np.flatnonzero((node_indices < len(level.nodes)) & is_sampled)
        node_indices = node_indices.take(rows)
        binned = block["bins"].take(rows, axis=1, mode="wrap")
        increments = (
            _compute_residuals(block["residuals"].take(rows), binned, level.earlier)
            + 1j
        )
        if level.weighted:
            increments *= block["weights"].take(rows)
        for group, total, count in zip(self._runs, self._totals, self._counts):
            flat_indices = _ravel_indices([node_indices, *binned[group]], total.shape)
            np.add.at(total.reshape(-1), flat_indices, increments)
            if level.weighted:
                np.add.at(count.reshape(-1), flat_indices, 1.0)

    def by_node(self) -> np.ndarray:
        """Return one histogram per node."""
        total = _marginalize_histograms(self._totals)
        count = (
            _marginalize_histograms(self._counts)
            if self._level.weighted
            else total.imag
        )
        stats = np.column_stack([total.real, total.imag, count])
        return stats.reshape(len(self._level.nodes), -1, 3)


def _build_histograms(
    packed: PackedRows, levels: Sequence[_TreeLevel]
) -> list[np.ndarray]:
    """Aggregate weighted residuals, weights and counts of sampled rows by level, node and bin."""
    bins = packed.bins
    widths = [len(level.nodes) for level in levels]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        accumulators = [_HistogramAccumulator(level, bins.sizes) for level in levels]
        for block in _deserialize_blocks(batches, bins):
            for acc in accumulators:
                acc.add(block)
        return enumerate(
            histogram for acc in accumulators for histogram in acc.by_node()
        )

    histograms = np.zeros((sum(widths), sum(bins.sizes), 3))
    partials = packed.batches.mapPartitions(aggregate_partition)
    if (
        partials.getNumPartitions() * np.mean(widths) * sum(bins.sizes)
        > _UNSHUFFLED_SUMS
    ):
        # Collect only one histogram per node, regardless of the training set size.
        partials = partials.reduceByKey(
            np.add, min(sum(widths), partials.context.defaultParallelism)
        )
    for node_index, histogram in partials.collect():
        histograms[node_index] += histogram
    return np.split(histograms, np.cumsum(widths)[:-1])


def _group_inputs(sizes: Sequence[int], n_nodes: int) -> list[slice]:
    """Group adjacent features into joint histograms so each row needs one update per group."""
    starts = [0]
    for feature in range(1, len(sizes)):
        if (
            n_nodes * math.prod(sizes[starts[-1] : feature + 1]) > _JOINT_CELLS
            or sizes[feature] == 1
        ):
            starts.append(feature)
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def _ravel_indices(indices: Sequence[np.ndarray], shape: Sequence[int]) -> np.ndarray:
    """Compute ``np.ravel_multi_index`` using the smallest possible integer dtype."""
    flat_indices = indices[0].astype(np.min_scalar_type(math.prod(shape)))
    for index, size in zip(indices[1:], shape[1:]):
        flat_indices *= size
        flat_indices += index
    return flat_indices.astype(np.intp)


def _marginalize_histograms(joint_histograms: Sequence[np.ndarray]) -> np.ndarray:
    """Reduce joint histograms to per-feature histograms, flattened by node, feature and bin."""
    marginals = [
        histogram.sum(axis=(*range(1, axis), *range(axis + 1, histogram.ndim)))
        for histogram in joint_histograms
        for axis in range(1, histogram.ndim)
    ]
    return np.hstack(marginals).ravel()


def _subsample_mask(keys: np.ndarray, salts: np.ndarray, share: float) -> np.ndarray:
    """Return a mask of the rows sampled for a tree, using multiplicative hashing of row keys."""
    return (keys ^ salts[0]) * (salts[1] | 1) <= math.ceil(share * 2**32) - 1


class _Split(NamedTuple):
    gain: float
    slot: int
    left_values: list[float]
    left: np.ndarray
    right: np.ndarray


def _find_best_split(
    histogram: np.ndarray, bins: Bins, features: Sequence[int], min_leaf: int
) -> _Split | None:
    """Return the split that most reduces squared error, or None if no valid split reduces it.

    Ties go to the first candidate. Unordered categories are sorted by mean residual.
    """
    sizes = bins.sizes
    offsets = np.cumsum([0, *sizes])
    bin_to_feature = np.repeat(np.arange(len(sizes)), sizes)
    parent = histogram[: sizes[0]].sum(axis=0)
    left = np.zeros_like(histogram)
    bin_orders = {}
    with np.errstate(divide="ignore", invalid="ignore"):
        for feature in features:
            stats = histogram[offsets[feature] : offsets[feature + 1]]
            if feature in bins.unordered:
                bin_orders[feature] = np.argsort(
                    stats[:, 0] / stats[:, 1], kind="stable"
                )
                stats = stats[bin_orders[feature]]
            stats.cumsum(axis=0, out=left[offsets[feature] : offsets[feature + 1]])
        right = parent - left
        mean_diff = left[:, 0] / left[:, 1] - right[:, 0] / right[:, 1]
        gains = mean_diff**2 * (left[:, 1] * right[:, 1]) / parent[1]
    min_child_stats = np.minimum(left, right)
    gains = np.where(
        (min_child_stats[:, 1] > 0) & (min_child_stats[:, 2] >= min_leaf), gains, 0.0
    )
    best = gains.argmax()
    if not gains[best]:
        return None
    feature = int(bin_to_feature[best])
    split_bin = best - offsets[feature]
    values = (
        np.sort(bin_orders[feature][: split_bin + 1])
        if feature in bin_orders
        else [bins.thresholds[feature][split_bin]]
    )
    return _Split(
        float(gains[best]), feature, list(map(float, values)), left[best], right[best]
    )
