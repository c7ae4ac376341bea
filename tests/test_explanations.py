"""Tests for Shapley values against brute force and local surrogates against a linear model."""

import math
from itertools import combinations

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, lit

from termwise.columns import ROW_KEY, TRAIN, VALID
from termwise.functions.draws import weighted_choice
from termwise.models.boosting import fit_trees, training_data
from termwise.models.inputs import build_matrix
from termwise.models.settings import TreeSettings
from termwise.models.shapley import compute_contributions, summarize_contributions
from termwise.models.surrogate import SurrogateSettings, fit_local_surrogates
from termwise.models.trees import read_trees
from tests.known_rule import make_feature_df, make_synthetic_matrix
from tests.support import session_settings


@pytest.fixture(scope="module")
def matrix(spark):
    return make_synthetic_matrix(spark)


@pytest.fixture(scope="module")
def model(matrix):
    settings = TreeSettings(
        n_trees=3, learning_rate=0.9, max_depth=4, unordered_categories=True
    )
    with training_data(matrix) as data:
        return fit_trees(data, settings)


def expected_subtree_output(tree, node, row, coalition):
    """Return a subtree's expected output, conditioned only on the features in ``coalition``."""
    if not node.children:
        return node.value
    left, right = (tree[child_id] for child_id in node.children)
    if node.slot not in coalition:
        total = sum(
            expected_subtree_output(tree, child, row, coalition) * child.n_rows
            for child in (left, right)
        )
        return total / (left.n_rows + right.n_rows)
    return expected_subtree_output(
        tree, left if node.goes_left(row[node.slot]) else right, row, coalition
    )


def shapley_by_enumeration(trees, row):
    values = [0.0] * len(row)
    for tree in trees:
        split_features = {node.slot for node in tree.values() if node.children}
        for feature_idx in split_features:
            for size in range(len(split_features)):
                weight = 1 / (
                    len(split_features) * math.comb(len(split_features) - 1, size)
                )
                for coalition in combinations(split_features - {feature_idx}, size):
                    with_feature = expected_subtree_output(
                        tree, tree[0], row, {feature_idx, *coalition}
                    )
                    values[feature_idx] += weight * (
                        with_feature
                        - expected_subtree_output(tree, tree[0], row, coalition)
                    )
    return values


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_contributions_match_brute_force_shapley_values(
    spark, matrix, model, batch_rows
):
    df = matrix.rows.where(col("row_id") < 40)
    inputs = matrix.inputs
    trees = read_trees(spark, model)
    assert any(node.is_category for tree in trees for node in tree.values())
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        contributions = compute_contributions(df, model, inputs, ROW_KEY).collect()
    actual = {(row.row_id, row.feature): row.contribution for row in contributions}
    assert len(actual) == len(contributions) == 40 * len(inputs.names)
    for row_id, *values in df.select("row_id", *inputs.values()).collect():
        expected = shapley_by_enumeration(trees, values)
        assert [actual[row_id, name] for name in inputs.names] == pytest.approx(
            expected, abs=1e-12
        )


def test_contributions_and_base_value_sum_to_model_output(matrix, model):
    contributions = compute_contributions(
        matrix.subset(VALID), model, matrix.inputs, ROW_KEY
    ).toPandas()
    totals = contributions.groupby(["row_id", "base_value", "raw_output"])[
        "contribution"
    ].sum()
    assert len(totals) == 400 and contributions["base_value"].nunique() == 1
    for (_, base_value, raw_output), total in totals.items():
        assert base_value + total == pytest.approx(raw_output, abs=1e-12)
    assert set(contributions[contributions["feature_value"].isna()]["feature"]) == {
        "entry_score"
    }


@pytest.mark.parametrize(
    "favoured", [["1"], ["0", "1", "2"], ["0", "1", "2", "3", "5"]]
)
def test_unseen_category_follows_same_branch_as_model(spark, favoured):
    matrix = build_matrix(
        make_feature_df(spark, col("admit_method").isin(favoured).cast("double"))
    )
    settings = TreeSettings(
        n_trees=1, max_depth=1, input_share=1.0, unordered_categories=True
    )
    with training_data(matrix) as data:
        stump = fit_trees(data, settings)
    unseen_df = matrix.rows.where("row_id = 0").withColumn("admit_method_code", lit(-1))
    contributions = compute_contributions(
        unseen_df, stump, matrix.inputs, ROW_KEY
    ).collect()
    total = contributions[0].base_value + sum(row.contribution for row in contributions)
    assert total == pytest.approx(contributions[0].raw_output, abs=1e-12)


def test_weighted_choice_samples_rare_categories_proportionally(spark):
    counts = {-1: 1, 0: 1_499, 4: 100, 7: 400}
    sample_counts_df = (
        spark.range(400_000).groupBy(weighted_choice(counts, 1, "id")).count()
    )
    assert dict(sample_counts_df.collect()) == pytest.approx(
        {k: 200 * n for k, n in counts.items()}, rel=0.2
    )


def test_contribution_summary_reports_feature_rank_and_effect_direction(matrix, model):
    contributions_df = compute_contributions(
        matrix.subset(VALID), model, matrix.inputs, ROW_KEY
    )
    summary = {
        row.feature: row for row in summarize_contributions(contributions_df).collect()
    }
    assert (summary["prev_gpa"].feature_rank, summary["load_factor"].feature_rank) == (
        1,
        2,
    )
    assert summary["prev_gpa"].value_correlation > 0.9
    assert summary["load_factor"].value_correlation < -0.9
    constant = summary["registered"]
    assert (constant.mean_abs_contribution, constant.value_correlation) == (0, None)


def test_surrogate_recovers_linear_model(matrix):
    linear_expr = "2 * prev_gpa - load_factor + if(admit_method_code = 3, 0.1, 0)"
    linear_model = SQLTransformer(
        statement=f"SELECT *, {linear_expr} AS prediction FROM __THIS__"
    )
    df = matrix.subset(VALID).where("admit_method_code = 3 AND entry_score IS NULL")
    settings = SurrogateSettings(n_samples=2_000, n_features=3)

    fits_df = fit_local_surrogates(
        df, ROW_KEY, linear_model, matrix.inputs, matrix.subset(TRAIN), settings
    )

    uniform_std = math.sqrt(1 / 12)
    fits_by_row = fits_df.orderBy("feature_rank").toPandas().groupby("row_id")
    assert len(fits_by_row) == df.count() > 1
    for _, fit in fits_by_row:
        assert fit["feature"].tolist() == [
            "prev_gpa",
            "load_factor",
            "admit_method_code",
        ]
        assert fit["weight"].tolist() == pytest.approx(
            [2 * uniform_std, -uniform_std, 0.1], rel=0.05
        )
        assert fit["fit_r2"].min() > 0.999
