"""Test that categories packed into one integer key produce the same matrix as string columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termwise.columns import CATEGORIES, ROW_KEY
from termwise.functions.bands import MISSING_CATEGORY
from termwise.models.inputs import build_matrix
from termwise.operators import category_keys
from termwise.operators.category_keys import CategoryKeys
from termwise.operators.encoding import encode_categories, fit_category_codes
from termwise.operators.shapes import create_local_table
from termwise.plans.loading import DataFolder
from tests.support import final_plan


def assert_same_matrix(actual, expected):
    assert actual.rows.dtypes == expected.rows.dtypes
    assert Counter(actual.rows.collect()) == Counter(expected.rows.collect())
    assert Counter(actual.inputs.codes.collect()) == Counter(
        expected.inputs.codes.collect()
    )
    actual_df, expected_df = (
        m.featured.select("set_type", *ROW_KEY, *CATEGORIES) for m in (actual, expected)
    )
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


@pytest.mark.usefixtures("as_if_large")
def test_matrix_does_not_store_or_join_category_strings(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir, with_scoring=True)
    matrix = data.matrix()
    assert "Join" not in final_plan(matrix.rows)
    assert not set(spark.read.parquet(*matrix.rows.inputFiles()).columns) & set(
        CATEGORIES
    )
    assert_same_matrix(matrix, build_matrix(data.stored_features()))


def test_high_cardinality_categories_skip_key_packing(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(category_keys, "COLUMN_BITS", 1)
    data = DataFolder(spark, awkward_dir, with_scoring=True)
    assert CategoryKeys.find(data.admissions, CATEGORIES) is None
    assert_same_matrix(data.matrix(), build_matrix(data.stored_features()))


def test_edge_case_and_unseen_values_round_trip_through_packed_key(spark):
    # Synthetic values; the last two are deliberately invalid UTF-8.
    values = [
        None,
        b"",
        b"a,b",
        MISSING_CATEGORY.encode(),
        "Việt".encode(),
        b"\xfe",
        b"\xff",
    ]
    rows = [(n, value, values[-1 - n]) for n, value in enumerate(values)]
    df = create_local_table(spark, rows, "n int, x binary, y binary")
    df = df.withColumns({name: col(name).cast("string") for name in "xy"})
    keys = CategoryKeys.find(df, ["x", "y"])
    codes = fit_category_codes(df.filter("n < 6"), ["x", "y"])

    def collect_sorted(encoded_df):
        return sorted(
            encoded_df.select("n", F.hex("x"), F.hex("y"), "x_code", "y_code").collect()
        )

    restored_df = keys.fold(df).withColumns(keys.texts() | keys.codes(codes))
    assert collect_sorted(restored_df) == collect_sorted(
        encode_categories(df, codes, ["x", "y"])
    )
    assert collect_sorted(restored_df)[-1].x_code == -1
