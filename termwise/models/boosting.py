"""Train gradient-boosted trees on the completion rate, with optional early stopping."""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from threading import Lock

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    floor,
    get,
    greatest,
    lit,
    size,
)

from termwise.columns import CREDITS, LABEL, ROW_KEY, TRAIN, VALID
from termwise.functions.draws import uniform
from termwise.models.binned import (
    Bins,
    PackedRows,
    equal_frequency_thresholds,
    grow_trees,
    pack_rows,
)
from termwise.models.inputs import VECTOR, ModelInputs, ModelMatrix
from termwise.models.settings import TreeSettings
from termwise.models.trees import GRADIENT_SCALE, to_gbt_model
from termwise.operators.quantiles import count_column_values
from termwise.operators.sequences import (
    POSITION,
    LookbackSpec,
    with_lookback,
    total_name,
)
from termwise.operators.splits import SEED, in_set
from termwise.workspace import shared_folder, temporary_tables

HISTOGRAM_BINS = 32
# Each native MLlib fit caches several objects per row, so larger training sets are packed.
MAX_UNPACKED_ROWS = 500_000
# Approximate sample size for packed bin thresholds (MLlib uses 10,000). Training uses all rows.
BINNING_SAMPLE_ROWS = 100_000
# Keep unpacked rows in a few small partitions, since every split collects a histogram from each.
SMALL_PARTITION_ROWS = 20_000
MAX_SMALL_PARTITIONS = 8

_WEIGHT = "_weight"
# Fractions of the total boosting rounds that early stopping tries before a full fit.
_PARTIAL_FIT_FRACTIONS = (0.1, 0.4)


@dataclass(frozen=True)
class TrainingData:
    """Feature vectors for the TRAIN and VALID splits, reusable across fits.

    Small datasets are cached directly. Large ones are cached only in packed form, by ``packer``.
    """

    train: DataFrame
    valid: DataFrame
    n_valid: int
    inputs: ModelInputs
    packer: "_Packer | None" = None

    def for_many_scores(self) -> "TrainingData":
        """Return the data with the VALID split materialized to avoid recomputing it on each use."""
        return (
            replace(self, valid=self.packer.stored_valid(self)) if self.packer else self
        )

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """The quantization levels of each numeric feature.

        Levels are the distinct values, or ``HISTOGRAM_BINS`` evenly spaced quantiles if there are
        too many. They are exact over all training rows, so they do not depend on partitioning.
        """
        n_numeric = len(self.inputs.numeric)
        if self.packer:
            df, n_rows, values = (
                self.packer.rows,
                self.packer.n_rows,
                self.inputs.values(),
            )
        else:
            df = self.train.select(vector_to_array(col(VECTOR)).alias(VECTOR))
            n_rows, values = df.count(), [
                col(VECTOR)[feature] for feature in range(n_numeric)
            ]
        counts_df = count_column_values(df.select(*values[:n_numeric]))
        n_below = col(total_name("n"))
        start_bin, end_bin = (
            floor(rank * (HISTOGRAM_BINS - 1) / n_rows)
            for rank in (n_below, n_below + col("n"))
        )
        candidates = (
            with_lookback(counts_df, ["series"], ["value"], LookbackSpec(totals=["n"]))
            .withColumn("is_quantile", (n_below == 0) | (end_bin > start_bin))
            .filter(col("is_quantile") | (col(POSITION) <= HISTOGRAM_BINS + 1))
            .collect()
        )

        def get_levels(feature: int) -> np.ndarray:
            rows = [row for row in candidates if row.series == feature]
            is_low_cardinality = len(rows) <= HISTOGRAM_BINS
            return np.unique(
                [row.value for row in rows if is_low_cardinality or row.is_quantile]
            )

        return list(map(get_levels, range(n_numeric)))


class _Packer:
    """Lazily packs and caches the training rows on first use."""

    def __init__(self, rows: DataFrame, n_rows: int) -> None:
        self.rows = rows
        self.n_rows = n_rows
        self._lock = Lock()
        self._packed: dict[bool, PackedRows] = {}
        self._valid: DataFrame | None = None
        self._tables = ExitStack()

    def packed(self, data: TrainingData, unordered: bool) -> PackedRows:
        """Return the packed rows, binned for either ordered or unordered categorical features."""
        with self._lock:
            if unordered not in self._packed:
                bins = _build_bins(data) if unordered else self._even_bins(data.inputs)
                packed = pack_rows(
                    self.rows, self.n_rows, data.inputs.values(), row_weight(), bins
                )
                self._packed[unordered] = packed
                packed.batches.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
            return self._packed[unordered]

    def stored_valid(self, data: TrainingData) -> DataFrame:
        """Return the validation set, materializing it to a temporary table on first use."""
        with self._lock:
            if self._valid is None:
                materialize = self._tables.enter_context(
                    temporary_tables(data.valid.sparkSession)
                )
                self._valid = materialize(data.valid)
            return self._valid

    def release(self) -> None:
        """Unpersist the cached batches and drop the temporary validation table."""
        for packed in self._packed.values():
            packed.batches.unpersist()
        self._tables.close()

    def _even_bins(self, inputs: ModelInputs) -> Bins:
        is_sampled = (
            uniform(SEED, lit("bins"), *ROW_KEY) < BINNING_SAMPLE_ROWS / self.n_rows
        )
        sample = self.rows.filter(is_sampled).select(*inputs.values()).toArrow()
        return Bins(
            [
                equal_frequency_thresholds(column.to_numpy(), HISTOGRAM_BINS)
                for column in sample.columns
            ]
        )


def _build_bins(data: TrainingData) -> Bins:
    """Build one bin per numeric quantization level and one per category code."""
    levels = [*data.levels, *map(np.arange, _category_cardinalities(data.inputs))]
    midpoints = [(values[:-1] + values[1:]) / 2 for values in levels]
    return Bins(midpoints, unordered=range(len(data.levels), len(levels)))


def row_weight() -> Column:
    """Return the sample weight for weighted fits: registered credits, floored at 0."""
    return greatest("registered", lit(0))


@contextmanager
def training_data(matrix: ModelMatrix) -> Iterator[TrainingData]:
    """Prepare a model matrix for training, and release the caches on exit.

    MLlib samples rows by their position within a partition. Partitioning and sorting by key, with
    a partition count derived from the row count, makes a fit reproducible on any cluster and after
    executor loss.
    """
    shared_folder(matrix.featured.sparkSession)
    counts_df = matrix.featured.agg(count_if(in_set(TRAIN)), count_if(in_set(VALID)))
    n_train, n_valid = counts_df.first()
    if n_train == 0:
        raise ValueError("There are no training rows to fit a model on")
    df = matrix.subset(TRAIN)
    packer = _Packer(df, n_train) if n_train > MAX_UNPACKED_ROWS else None
    if not packer:
        n_partitions = min(
            math.ceil(n_train / SMALL_PARTITION_ROWS), MAX_SMALL_PARTITIONS
        )
        df = df.repartition(n_partitions, *ROW_KEY).sortWithinPartitions(*ROW_KEY)
    train_df = matrix.inputs.assemble(df).select(
        VECTOR, LABEL, row_weight().alias(_WEIGHT)
    )
    valid_df = matrix.inputs.assemble(matrix.subset(VALID))
    valid_df = valid_df.select(VECTOR, LABEL, *CREDITS, lit(1.0).alias(_WEIGHT))
    with ExitStack() as stack:
        if packer:
            stack.callback(packer.release)
        else:
            stack.callback(train_df.persist().unpersist)
            stack.callback(valid_df.persist().unpersist)
        yield TrainingData(train_df, valid_df, n_valid, matrix.inputs, packer)


def fit_trees(data: TrainingData, settings: TreeSettings) -> GBTRegressionModel:
    """Fit one model, with early stopping if patience is set and there are validation rows."""
    if settings.patience and data.n_valid:
        return fit_with_early_stopping(data, settings).model
    return _fit_all_rounds(data, settings)


def _fit_all_rounds(data: TrainingData, settings: TreeSettings) -> GBTRegressionModel:
    regressor = GBTRegressor(
        featuresCol=VECTOR,
        labelCol=LABEL,
        lossType="squared",
        maxIter=settings.n_trees,
        stepSize=settings.learning_rate / GRADIENT_SCALE,
        maxDepth=settings.max_depth,
        maxBins=HISTOGRAM_BINS,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.input_share)),
        minInstancesPerNode=settings.min_leaf,
        seed=settings.seed,
    )
    train_df = data.train
    if settings.weighted:
        regressor.setWeightCol(_WEIGHT)
    if data.packer:
        trees = grow_trees(
            data.packer.packed(data, settings.unordered_categories), settings
        )
        return to_gbt_model(
            train_df.sparkSession, trees, regressor, len(data.inputs.names)
        )
    if settings.unordered_categories:
        cardinalities = _category_cardinalities(data.inputs)
        regressor.setMaxBins(max(HISTOGRAM_BINS, *cardinalities))
        train_df = _quantize_numeric_inputs(data)
        train_df = train_df.withMetadata(
            VECTOR, _nominal_metadata(data.inputs, cardinalities)
        )
    return regressor.fit(train_df)


def _quantize_numeric_inputs(data: TrainingData) -> DataFrame:
    """Quantize each numeric feature to the nearest of at most ``HISTOGRAM_BINS`` levels.

    MLlib uses a single ``maxBins``, which must cover the highest-cardinality categorical feature.
    Quantizing prevents that cardinality from affecting numeric splits. Thresholds fall midway
    between levels, so they split the original values in the same way.
    """
    values = vector_to_array(col(VECTOR))
    n_numeric = len(data.inputs.numeric)

    def quantize_feature(feature: int) -> Column:
        levels = data.levels[feature]
        midpoints = lit((levels[:-1] + levels[1:]) / 2)
        midpoints_below = F.filter(
            midpoints, lambda midpoint: midpoint < col(VECTOR)[feature]
        )
        return get(lit(levels), size(midpoints_below))

    codes = F.slice(VECTOR, n_numeric + 1, len(data.inputs.names))
    quantized = concat(array(*map(quantize_feature, range(n_numeric))), codes)
    return data.train.withColumn(VECTOR, values).withColumn(
        VECTOR, array_to_vector(quantized)
    )


def _category_cardinalities(inputs: ModelInputs) -> list[int]:
    max_codes = dict(inputs.codes.groupBy("column_name").max("code").collect())
    return [max_codes[name] + 1 for name in inputs.categories]


def _nominal_metadata(inputs: ModelInputs, cardinalities: Sequence[int]) -> dict:
    """Build the column metadata that tells MLlib which features in the vector are categorical."""
    features = enumerate(zip(inputs.coded, cardinalities), start=len(inputs.numeric))
    nominal = [
        {"idx": index, "name": name, "num_vals": n} for index, (name, n) in features
    ]
    return {"ml_attr": {"num_attrs": len(inputs.names), "attrs": {"nominal": nominal}}}


@dataclass(frozen=True)
class EarlyStoppingResult:
    """A model truncated to its best round, and the validation RMSE per round until stopping."""

    model: GBTRegressionModel
    curve: Sequence[float]


def fit_with_early_stopping(
    data: TrainingData, settings: TreeSettings
) -> EarlyStoppingResult:
    """Add trees until the validation error has not improved for ``settings.patience`` rounds.

    MLlib supports neither patience nor warm starts. Fits with the same seed produce the same
    initial trees, so shorter fits are tried first. These add at most 50% to the longest fit.
    """
    if not settings.patience or not data.n_valid:
        raise ValueError("Early stopping needs a patience and validation rows")
    partial_rounds = [
        int(fraction * settings.n_trees) for fraction in _PARTIAL_FIT_FRACTIONS
    ]
    for n_rounds in [
        *(n for n in partial_rounds if n > 2 * settings.patience),
        settings.n_trees,
    ]:
        model = _fit_all_rounds(data, replace(settings, n_trees=n_rounds))
        curve = [
            math.sqrt(loss)
            for loss in model.evaluateEachIteration(data.valid, "squared")
        ]
        if stopping_round := find_stopping_round(curve, settings.patience):
            break
    curve = curve[:stopping_round]
    return EarlyStoppingResult(
        _truncate_model(model, curve.index(min(curve)) + 1), curve
    )


def find_stopping_round(curve: Sequence[float], patience: int) -> int | None:
    """Return the first 1-based round that is ``patience`` rounds past the best so far, or None."""
    best_index = 0
    for index, error in enumerate(curve):
        if error < curve[best_index]:
            best_index = index
        elif index - best_index >= patience:
            return index + 1
    return None


def _truncate_model(model: GBTRegressionModel, n_trees: int) -> GBTRegressionModel:
    """Return a model with the first ``n_trees`` trees. The required constructor is JVM-only."""
    gateway = SparkSession.active().sparkContext._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, n_trees)
    weights = gateway.new_array(gateway.jvm.double, n_trees)
    for index, tree, weight in zip(
        range(n_trees), model._java_obj.trees(), model.treeWeights
    ):
        trees[index], weights[index] = tree, weight
    java_model = regression.GBTRegressionModel(
        model.uid, trees, weights, model.numFeatures
    )
    return model._copyValues(GBTRegressionModel(java_model))
