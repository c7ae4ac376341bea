"""Tests for training on packed rows, compared with MLlib on synthetic data with a known target."""

from dataclasses import replace
from functools import partial
from threading import Barrier

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termwise.columns import TRAIN
from termwise.concurrency import RequestBatcher, run_together
from termwise.models import binned, boosting, tuning
from termwise.models.boosting import fit_with_early_stopping, fit_trees, training_data
from termwise.models.inputs import NUMERIC_INPUTS, ModelMatrix
from termwise.models.settings import Budget, Member, SearchSpace, TreeSettings
from termwise.models.trees import gain_importances, read_trees
from tests.known_rule import make_synthetic_matrix

NO_SUBSAMPLING_SETTINGS = TreeSettings(
    n_trees=3, learning_rate=0.5, max_depth=3, row_share=1.0, input_share=1.0
)
SUBSAMPLING_SETTINGS = replace(
    NO_SUBSAMPLING_SETTINGS, max_depth=2, row_share=0.7, input_share=0.7
)


@pytest.fixture(scope="module")
def matrix(spark):
    """Return low-cardinality features, so every binning strategy gives each value its own bin."""
    base_matrix = make_synthetic_matrix(spark)
    discrete_columns = {name: F.round(name, 1) for name in NUMERIC_INPUTS}
    discrete_columns["registered"] = col("row_id") % 7 + 1
    return ModelMatrix(
        base_matrix.featured.withColumns(discrete_columns), base_matrix.inputs
    )


@pytest.fixture
def all_packed(monkeypatch):
    monkeypatch.setattr(boosting, "MAX_UNPACKED_ROWS", 0)


def fit(matrix, settings):
    with training_data(matrix) as data:
        return fit_trees(data, settings)


def outputs(model, matrix):
    predictions_df = model.transform(matrix.inputs.assemble(matrix.subset(TRAIN)))
    return dict(predictions_df.select("row_id", "prediction").collect())


def cached_bytes(spark):
    storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
    return {rdd.id(): rdd.memSize() + rdd.diskSize() for rdd in storage_info}


@pytest.mark.parametrize(
    "changes", [{}, {"min_leaf": 150, "weighted": True, "unordered_categories": True}]
)
def test_packed_fit_matches_mllib_without_subsampling(
    spark, matrix, monkeypatch, changes
):
    settings = replace(NO_SUBSAMPLING_SETTINGS, **changes)
    mllib_model = fit(matrix, settings)
    monkeypatch.setattr(boosting, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(boosting.GBTRegressor, "fit", None)
    packed_model = fit(matrix, settings)

    assert outputs(packed_model, matrix) == pytest.approx(
        outputs(mllib_model, matrix), abs=1e-5
    )
    packed_trees, mllib_trees = (
        read_trees(spark, model) for model in (packed_model, mllib_model)
    )
    assert gain_importances(packed_trees, 24) == pytest.approx(
        gain_importances(mllib_trees, 24), abs=1e-5
    )
    assert any(
        node.is_category for tree in packed_trees for node in tree.values()
    ) == bool(changes)


def test_fit_is_independent_of_partitioning_and_residual_persistence(
    spark, matrix, monkeypatch, all_packed
):
    model = fit(matrix, SUBSAMPLING_SETTINGS)
    sample_sizes = [tree[0].n_rows for tree in read_trees(spark, model)]
    assert (
        sample_sizes == pytest.approx([0.7 * 1_600] * 3, rel=0.06)
        and len(set(sample_sizes)) > 1
    )
    monkeypatch.setattr(binned, "UNSTORED_TREES", 1)
    monkeypatch.setattr(binned, "PARTITION_ROWS", 150)
    refit_model = fit(
        ModelMatrix(matrix.featured.repartition(3), matrix.inputs), SUBSAMPLING_SETTINGS
    )
    assert outputs(refit_model, matrix) == outputs(model, matrix)


def test_all_fits_share_one_small_cache(spark, matrix, all_packed):
    before = cached_bytes(spark)
    with training_data(matrix) as data:
        fit_trees(data, replace(SUBSAMPLING_SETTINGS, n_trees=1))
        result = fit_with_early_stopping(
            data, replace(SUBSAMPLING_SETTINGS, patience=2)
        )
        [size] = [
            size for rdd_id, size in cached_bytes(spark).items() if rdd_id not in before
        ]
    assert size < 60 * 1_600 and cached_bytes(spark).keys() <= before.keys()
    assert result.model.getNumTrees == np.argmin(result.curve) + 1


def test_equal_frequency_binning_uses_one_bin_for_dominant_value():
    values = np.append(np.zeros(9_000), np.arange(1, 301))
    assert binned.equal_frequency_thresholds(values, 4).tolist() == [0.5, 100.5, 200.5]
    assert binned.equal_frequency_thresholds(np.zeros(5), 4).tolist() == []


@pytest.mark.parametrize(
    "changes", [{}, {"weighted": True, "unordered_categories": True}]
)
def test_disabling_fast_paths_does_not_change_trees(
    matrix, monkeypatch, all_packed, changes
):
    settings = replace(SUBSAMPLING_SETTINGS, n_trees=2, max_depth=7, **changes)
    with training_data(matrix) as data:
        packed = data.packer.packed(data, settings.unordered_categories)
        trees = binned.grow_trees(packed, settings)
        for name in ("_JOINT_CELLS", "_COMPARED_LEVELS", "_UNSHUFFLED_SUMS"):
            monkeypatch.setattr(binned, name, 0)
        assert binned.grow_trees(packed, settings) == trees


def test_small_histograms_use_one_job_per_tree_level(spark, matrix, all_packed):
    sc = spark.sparkContext
    with training_data(matrix) as data:
        packed = data.packer.packed(data, unordered=False)
        sc.setLocalProperty("spark.jobGroup.id", "levels")
        binned.grow_trees(packed, replace(SUBSAMPLING_SETTINGS, n_trees=1))
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(sc.statusTracker().getJobIdsForGroup("levels"))
        == SUBSAMPLING_SETTINGS.max_depth
    )


@pytest.mark.parametrize("n_bins", [5, 300])
def test_rows_are_binned_before_shuffle(matrix, n_bins):
    bins = binned.Bins([np.arange(n_bins - 1) + 0.5] * 20)
    values = [(col("row_id") + i) % n_bins for i in range(20)]
    blocks_df = binned.pack_rows(
        matrix.subset(TRAIN), 1_600, values, col("row_id"), bins
    ).blocks
    shuffle_node = blocks_df._jdf.queryExecution().optimizedPlan().child()
    assert (shuffle_node.nodeName(), shuffle_node.output().size()) == (
        "RepartitionByExpression",
        4,
    )
    unpacked = list(binned._deserialize_blocks(blocks_df.toArrow().to_batches(), bins))
    ids, bin_indices = (
        np.hstack([block[name] for block in unpacked]) for name in ("weights", "bins")
    )
    assert sorted(ids) == list(range(1_600))
    assert (bin_indices == (ids + np.arange(20)[:, None]) % n_bins).all()


def test_trials_are_scored_without_scanning_full_matrix(
    matrix, monkeypatch, all_packed
):
    member = Member("a", SUBSAMPLING_SETTINGS, space=SearchSpace(max_depth=(1, 2)))
    input_files = []

    def fit_spy(data, settings):
        input_files.append(set(data.valid.inputFiles()))
        return fit_trees(data, settings)

    monkeypatch.setattr(tuning, "fit_trees", fit_spy)
    with training_data(matrix) as data:
        best = tuning.search(data, member, Budget(n_trees=1, n_trials=2)).best
        assert best.rmse == pytest.approx(
            tuning._validation_rmse(data, best.settings), rel=1e-12
        )
    first_files, second_files, matrix_files = input_files
    assert (
        first_files
        and first_files == second_files
        and first_files.isdisjoint(matrix_files)
    )


def test_packed_quantization_levels_are_exact_without_feature_vectors(
    spark, all_packed
):
    matrix = make_synthetic_matrix(spark)
    with training_data(matrix) as data:
        levels = replace(data, train=None).levels
    columns = matrix.subset(TRAIN).select(*matrix.inputs.values()).toArrow().columns
    quantile_indices = np.append(0, -(-np.arange(1, 32) * 1_600 // 31) - 1)
    expected = [
        np.unique(np.sort(column.to_numpy())[quantile_indices]).tolist()
        for column in columns
    ]
    assert [feature_levels.tolist() for feature_levels in levels] == expected[
        : len(NUMERIC_INPUTS)
    ]


def test_training_passes_read_compact_cache_without_arrow_conversion(
    spark, matrix, monkeypatch, all_packed
):
    before = cached_bytes(spark)
    with training_data(matrix) as data:
        packed = data.packer.packed(data, unordered=False)
        [size] = [
            size for rdd_id, size in cached_bytes(spark).items() if rdd_id not in before
        ]
        monkeypatch.setattr(type(packed.blocks), "mapInArrow", None)
        [tree] = binned.grow_trees(packed, replace(NO_SUBSAMPLING_SETTINGS, n_trees=1))
    assert size < 42 * 1_600 and tree[0].n_rows == 1_600


@pytest.mark.parametrize(
    ("value", "n_bytes"),
    [(17.0, 2), (1 - 2.0**-20, 4), (16 + 2.0**-20, 8), (999_999_999.0, 8)],
)
def test_float_downcasting_is_lossless(value, n_bytes):
    downcast = binned._downcast_floats(np.array([0.0, value]))
    assert (downcast.tolist(), downcast.itemsize) == ([0.0, value], n_bytes)


def test_batches_are_buffered_up_to_byte_limit(monkeypatch):
    batches = [pa.record_batch({"n": [n]}) for n in range(5)]
    monkeypatch.setattr(binned, "_HELD_BYTES", 3 * batches[0].nbytes)
    source = iter(batches)
    assert (next(binned._buffer_batches(source)), next(source)) == (
        batches[0],
        batches[3],
    )
    assert list(binned._buffer_batches(batches)) == batches


def test_concurrent_fits_share_jobs_and_match_sequential_fits(
    spark, matrix, all_packed
):
    sc = spark.sparkContext
    configs = [
        SUBSAMPLING_SETTINGS,
        replace(NO_SUBSAMPLING_SETTINGS, n_trees=1),
        replace(SUBSAMPLING_SETTINGS, n_trees=2, weighted=True),
    ]
    with training_data(matrix) as data:
        packed = data.packer.packed(data, unordered=False)
        fit_fns = [partial(binned.grow_trees, packed, settings) for settings in configs]
        sc.setLocalProperty("spark.jobGroup.id", "side by side")
        concurrent_results = run_together(spark, fit_fns)
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert concurrent_results == [fit_fn() for fit_fn in fit_fns]
    n_levels = sum(settings.n_trees * settings.max_depth for settings in configs)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("side by side")) < n_levels


def test_batched_job_failure_propagates_to_all_callers(spark):
    batcher, barrier = RequestBatcher(), Barrier(3)

    def fail(requests):
        raise OSError(f"lost {sorted(requests)}")

    def submit_request(request_id):
        with batcher.joined(), pytest.raises(OSError) as exc_info:
            barrier.wait()
            batcher.ask(request_id, fail)
        return str(exc_info.value)

    assert (
        run_together(spark, [partial(submit_request, n) for n in range(3)])
        == ["lost [0, 1, 2]"] * 3
    )


@pytest.mark.parametrize("n_thresholds", [0, 1, 31, 64, 300])
def test_bin_upper_bounds_are_inclusive(n_thresholds):
    values = np.arange(-2, 2 * n_thresholds + 2) / 2
    bin_indices = binned._bin_indices(np.arange(n_thresholds, dtype=float), values)
    assert bin_indices.tolist() == np.clip(np.ceil(values), 0, n_thresholds).tolist()


def test_numeric_values_are_passed_to_arrow_as_one_array_column(matrix):
    bins = binned.Bins([np.array([0.5])] * len(matrix.inputs.names))
    blocks_df = binned.pack_rows(
        matrix.subset(TRAIN), 1_600, matrix.inputs.values(), lit(1), bins
    ).blocks
    binning_node = blocks_df._jdf.queryExecution().optimizedPlan().child().child()
    assert (binning_node.nodeName(), binning_node.child().output().size()) == (
        "MapInArrow",
        2,
    )


def test_shuffle_chunks_reassemble_without_data_loss():
    bins = binned.Bins([np.array([999.5])])
    values = np.arange(2_500)
    columns = {"key": values, "numbers": [[n / 64, float(n), float(n)] for n in values]}
    chunks = binned._bin_batch(pa.record_batch(columns), bins)
    assert len(chunks) == 3
    [block] = binned._deserialize_blocks(
        [binned._build_block(list(binned._deserialize_blocks([chunks], bins)))], bins
    )
    assert (block["keys"] == values).all() and (block["weights"] == values).all()
    assert (block["residuals"] == values / 64).all() and (
        block["bins"] == (values > 999)
    ).all()
