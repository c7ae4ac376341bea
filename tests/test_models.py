"""Tests for training, early stopping, tuning and persistence on synthetic data with a known target."""

import math
from dataclasses import replace

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    lit,
    pmod,
    var_pop,
    when,
)

from termwise.columns import LABEL, VALID
from termwise.models import boosting, forecaster, inputs
from termwise.models.boosting import (
    fit_with_early_stopping,
    fit_trees,
    find_stopping_round,
    training_data,
)
from termwise.models.forecaster import Forecaster
from termwise.models.inputs import ModelMatrix, build_matrix
from termwise.models.settings import (
    ENSEMBLE,
    FULL,
    MEMBER_C,
    QUICK,
    Budget,
    Member,
    TreeSettings,
)
from termwise.models.training import RunOptions, train
from termwise.models.trees import read_trees
from termwise.models.tuning import sample_hyperparameters, search
from termwise.operators.splits import in_set
from tests.known_rule import make_feature_df, make_synthetic_matrix

SMALL_SETTINGS = TreeSettings(n_trees=3, learning_rate=0.5, max_depth=3)
STUMP_SETTINGS = TreeSettings(n_trees=1, max_depth=1, row_share=1.0, input_share=1.0)


@pytest.fixture(scope="module")
def matrix(spark):
    return make_synthetic_matrix(spark)


@pytest.fixture(scope="module")
def data(matrix):
    with training_data(matrix) as prepared:
        yield prepared


def validation_rmse(model, data):
    error = col("prediction") - col(LABEL)
    return math.sqrt(model.transform(data.valid).agg(avg(error * error)).first()[0])


def predict_distinct_rates(features_df, settings):
    members = [Member("m", settings)]
    run = train(build_matrix(features_df), RunOptions(members))
    return {round(row.pred_rate, 9) for row in run.forecast(VALID).collect()}


def test_fit_is_independent_of_partitioning(matrix, data):
    with training_data(
        ModelMatrix(matrix.featured.repartition(5), matrix.inputs)
    ) as repartitioned:
        actual_rmse = validation_rmse(fit_trees(repartitioned, SMALL_SETTINGS), data)
    assert actual_rmse == pytest.approx(
        validation_rmse(fit_trees(data, SMALL_SETTINGS), data), abs=1e-12
    )


def test_fit_is_reproducible_after_cache_eviction(matrix, data):
    with training_data(
        ModelMatrix(matrix.featured.coalesce(1), matrix.inputs)
    ) as coalesced:
        cached_rmse = validation_rmse(fit_trees(coalesced, SMALL_SETTINGS), data)
        coalesced.train.unpersist(blocking=True)
        assert validation_rmse(
            fit_trees(coalesced, SMALL_SETTINGS), data
        ) == pytest.approx(cached_rmse, abs=1e-12)


def test_importances_rank_informative_features_first(data):
    ranking = (
        Forecaster.fit(data, [Member("m", SMALL_SETTINGS)]).importances().collect()
    )
    assert [row.feature for row in ranking[:2]] == ["prev_gpa", "load_factor"]
    assert [row.feature_rank for row in ranking] == list(
        range(1, len(data.inputs.names) + 1)
    )
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_split_gains_sum_to_training_error_reduction(spark, data):
    model = fit_trees(data, replace(SMALL_SETTINGS, row_share=1.0))
    squared_error = F.sum(F.pow(col("prediction") - col(LABEL), 2))
    reduction_df = model.transform(data.train).agg(
        var_pop(LABEL) * count("*") - squared_error
    )
    gains = [
        node.error_reduction
        for tree in read_trees(spark, model)
        for node in tree.values()
    ]
    assert sum(gains) == pytest.approx(reduction_df.first()[0])


@pytest.mark.parametrize(
    ("curve", "stop"),
    [
        ([3, 2, 1], None),
        ([3, 2, 2, 2, 1], 4),
        ([1, 2, 0.5, 2], None),
        ([1, 2, 3, 0], 3),
    ],
)
def test_patience_resets_only_on_strict_improvement(curve, stop):
    assert find_stopping_round(curve, patience=2) == stop


def test_early_stopping_matches_full_fit_truncated_at_best_round(data):
    settings = replace(SMALL_SETTINGS, n_trees=24, max_depth=2, learning_rate=0.8)
    losses = fit_trees(data, settings).evaluateEachIteration(data.valid, "squared")
    expected = [
        math.sqrt(loss) for loss in losses[: find_stopping_round(losses, patience=2)]
    ]

    result = fit_with_early_stopping(data, replace(settings, patience=2))

    assert 8 < len(expected) < 24
    assert result.curve == pytest.approx(expected)
    assert result.model.getNumTrees == len(expected) - 2
    assert validation_rmse(result.model, data) == pytest.approx(min(expected))


def test_weighted_fit_uses_credits_as_sample_weights(spark):
    is_high_credit = pmod("row_id", lit(2)) == 0
    features_df = make_feature_df(spark, is_high_credit.cast("double"))
    features_df = features_df.withColumn(
        "registered", when(is_high_credit, 30).otherwise(10)
    )
    leaf_settings = replace(STUMP_SETTINGS, max_depth=0)
    assert predict_distinct_rates(features_df, leaf_settings) == {0.5}
    assert predict_distinct_rates(
        features_df, replace(leaf_settings, weighted=True)
    ) == {0.75}


def test_single_unordered_split_separates_any_category_subset(spark):
    features_df = make_feature_df(
        spark, col("admit_method").isin("0", "2", "4").cast("double")
    )
    assert predict_distinct_rates(
        features_df, replace(STUMP_SETTINGS, unordered_categories=True)
    ) == {0, 1}
    assert predict_distinct_rates(features_df, STUMP_SETTINGS) != {0, 1}


def test_high_cardinality_categories_are_uniquely_encoded_and_separable(spark):
    method = col("row_id") % 1_100
    features_df = make_feature_df(spark, (F.hash(method) > 0).cast("double"))
    features_df = features_df.withColumn("admit_method", method.cast("string"))
    codes_df = build_matrix(features_df).inputs.codes.filter(
        "column_name = 'admit_method'"
    )
    assert sorted(row.code for row in codes_df.collect()) == list(range(1_100))
    assert predict_distinct_rates(
        features_df, replace(STUMP_SETTINGS, unordered_categories=True)
    ) == {0, 1}


def test_category_cardinality_does_not_affect_numeric_splits(spark):
    features_df = make_feature_df(spark, (col("prev_gpa") > 0.4321).cast("double"))
    high_cardinality_df = features_df.withColumn(
        "subject_group", (col("row_id") % 200).cast("string")
    )
    settings = replace(STUMP_SETTINGS, unordered_categories=True)
    assert predict_distinct_rates(
        high_cardinality_df, settings
    ) == predict_distinct_rates(features_df, settings)


def test_quantization_levels_use_all_training_rows(spark, data, monkeypatch):
    row_id = col("id")
    sparse_feature = when(row_id <= 20, row_id).otherwise(0)
    values = array(
        row_id, sparse_feature, *[lit(0)] * (len(data.inputs.names) - 2)
    ).cast("array<double>")
    train_df = spark.range(1, 31_001).select(
        array_to_vector(values).alias(inputs.VECTOR)
    )
    monkeypatch.setattr(boosting.GBTRegressor, "fit", lambda _, df: df)
    fit_input_df = fit_trees(
        replace(data, train=train_df),
        replace(STUMP_SETTINGS, unordered_categories=True),
    )
    quantized = vector_to_array(col(inputs.VECTOR))
    uniform_levels, sparse_levels = fit_input_df.agg(
        *(collect_set(quantized[i]) for i in (0, 1))
    ).first()
    assert sorted(sparse_levels) == list(range(21))
    assert sorted(uniform_levels) == [1, *range(1_000, 31_001, 1_000)]


def test_member_forecast_is_unaffected_by_another_with_unordered_categories(matrix):
    ordered = Member("a", SMALL_SETTINGS)
    unordered = Member("sets", replace(STUMP_SETTINGS, unordered_categories=True))
    standalone, from_ensemble = (
        train(build_matrix(matrix.featured), RunOptions(members)).forecaster.only("a")
        for members in ([ordered], [ordered, unordered])
    )
    assert (
        standalone.forecast(matrix.rows).collect()
        == from_ensemble.forecast(matrix.rows).collect()
    )


def test_early_stopping_fits_at_most_50_percent_extra_trees(data, monkeypatch):
    tree_counts = []
    original_fit = boosting._fit_all_rounds

    def fit_stub(data, settings):
        tree_counts.append(settings.n_trees)
        return original_fit(data, STUMP_SETTINGS)

    monkeypatch.setattr(boosting, "_fit_all_rounds", fit_stub)
    fit_with_early_stopping(data, TreeSettings(patience=50))
    assert tree_counts == [200, 800, 2_000]


def test_interrupted_save_leaves_no_loadable_model(spark, data, tmp_path, monkeypatch):
    trained = Forecaster.fit(data, [Member("m", STUMP_SETTINGS)])
    trained.save(str(tmp_path))
    assert Forecaster.is_saved(spark, str(tmp_path))

    def fail_after_writing_trees(spark, steps):
        steps[0]()
        raise OSError("lost")

    monkeypatch.setattr(forecaster, "run_together", fail_after_writing_trees)
    with pytest.raises(OSError, match="lost"):
        trained.save(str(tmp_path))
    assert not Forecaster.is_saved(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no completely saved model"):
        Forecaster.load(spark, str(tmp_path))


def test_feature_columns_are_selected_by_naming_convention(spark):
    features_df = make_feature_df(spark, (col("prev_gpa") > 0.5).cast("double"))
    extra_columns = {
        "is_promising": col(LABEL),
        "prev_campus": lit("north"),
        "gpa": col(LABEL),
    }
    extended_df = features_df.withColumns(extra_columns)
    numeric, categorical = inputs.choose_inputs(extended_df)
    assert numeric == [*inputs.NUMERIC_INPUTS, "is_promising"]
    assert categorical == ["admit_method", "subject_group", "prev_campus"]
    assert predict_distinct_rates(extended_df, STUMP_SETTINGS) == {0, 1}


def test_ensemble_save_and_load_preserves_forecasts(spark, matrix, data, tmp_path):
    members = [
        Member("plain", SMALL_SETTINGS, weight=3),
        Member(
            "sets",
            replace(SMALL_SETTINGS, patience=2, unordered_categories=True),
            weight=1,
        ),
    ]
    Forecaster.fit(data, [Member("older", STUMP_SETTINGS)]).save(str(tmp_path))
    trained = Forecaster.fit(data, members)
    trained.save(str(tmp_path))
    loaded = Forecaster.load(spark, str(tmp_path))
    assert dict(zip(loaded.models, loaded.weights)) == {"plain": 0.75, "sets": 0.25}
    assert set(loaded.inputs.codes.collect()) == set(matrix.inputs.codes.collect())
    assert (
        loaded.forecast(matrix.rows).collect()
        == trained.forecast(matrix.rows).collect()
    )


def test_fit_rejects_duplicate_member_names(data):
    with pytest.raises(ValueError, match="different names"):
        Forecaster.fit(data, [Member("m", SMALL_SETTINGS), Member("m", STUMP_SETTINGS)])


def test_train_rejects_empty_training_set(matrix):
    with pytest.raises(ValueError, match="no training rows"):
        train(ModelMatrix(matrix.featured.filter(in_set(VALID)), matrix.inputs))


def test_budgets_cap_settings_without_enabling_early_stopping():
    assert [FULL.apply(member.settings) for member in ENSEMBLE] == [
        m.settings for m in ENSEMBLE
    ]
    assert [QUICK.apply(member.settings).patience for member in ENSEMBLE] == [
        None,
        3,
        3,
    ]


def test_sampled_hyperparameters_cover_search_space_and_preserve_fixed_settings():
    member = Member("m", TreeSettings(patience=7))
    candidates = sample_hyperparameters(member, FULL)
    assert (
        candidates == sample_hyperparameters(member, FULL)
        and len(set(candidates)) == 50
    )
    assert set(candidates).isdisjoint(
        sample_hyperparameters(replace(member, name="other"), FULL)
    )
    assert {settings.max_depth for settings in candidates} == set(range(3, 11))
    assert {settings.min_leaf for settings in candidates} == set(range(1, 11))
    for settings in candidates:
        assert 0.005 <= settings.learning_rate <= 0.05
        assert 0.6 <= min(settings.row_share, settings.input_share)
        assert max(settings.row_share, settings.input_share) <= 1
        assert (settings.n_trees, settings.patience) == (2_000, 7)


def test_default_budget_is_full_and_quick_budget_searches_all_depths():
    assert RunOptions().budget == FULL
    candidates = sample_hyperparameters(MEMBER_C, replace(QUICK, n_trials=40))
    assert {settings.max_depth for settings in candidates} == set(range(3, 11))
    assert {settings.min_leaf for settings in candidates} == set(range(1, 21))


def test_search_starts_no_new_trials_after_timeout(data):
    result = search(
        data, Member("m", STUMP_SETTINGS), Budget(n_trials=20, search_seconds=0)
    )
    assert [trial.number for trial in result.trials] == [0]
