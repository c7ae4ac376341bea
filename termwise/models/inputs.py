"""Feature column selection and feature vector assembly."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    raise_error,
    when,
)

from termwise.columns import (
    CATEGORIES,
    LABEL,
    ROW_KEY,
    SCORES,
    TEST,
    TRAIN,
    get_existing_columns,
)
from termwise.operators.encoding import encode_categories, code_name, fit_category_codes
from termwise.operators.features import FEATURES
from termwise.operators.shapes import create_local_table
from termwise.operators.splits import in_set
from termwise.workspace import materialize

NUMERIC_INPUTS = ("registered", *SCORES, *FEATURES)
# User-added columns in the feature table become model inputs if they have one of these prefixes.
FEATURE_PREFIXES = (
    "prev_",
    "is_",
    "gpa_",
    "credit_",
    "load_",
    "total_",
    "failed_",
    "expected_",
)
VECTOR = "_inputs"
# Sentinel for nulls, which MLlib rejects. It is below every score, gap and year, so a single
# split can isolate it.
MISSING_INPUT = -1e10


@dataclass(frozen=True)
class ModelInputs:
    """A model's feature columns and the category codes it was trained with."""

    numeric: Sequence[str]
    categories: Sequence[str]
    codes: DataFrame

    @property
    def coded(self) -> list[str]:
        """The names of the encoded categorical columns."""
        return [code_name(name) for name in self.categories]

    @property
    def names(self) -> list[str]:
        """All feature names, in vector order."""
        return [*self.numeric, *self.coded]

    def listing(self) -> DataFrame:
        """Return one row per feature with its vector index, name and categorical flag."""
        rows = [
            (slot, name, name in self.coded) for slot, name in enumerate(self.names)
        ]
        schema = "slot int, feature string, is_category boolean"
        return create_local_table(self.codes.sparkSession, rows, schema)

    def encode(self, features_df: DataFrame) -> DataFrame:
        """Add the category code columns. Values unseen in training are encoded as -1."""
        return encode_categories(features_df, self.codes, self.categories)

    def values(self) -> list[Column]:
        """Return the features as doubles, with nulls replaced by ``MISSING_INPUT``."""
        sentinel = lit(MISSING_INPUT)
        return [coalesce(name, sentinel) for name in self.names]

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``VECTOR`` column. Requires all feature columns and raises on NaN.

        Builds a dense vector from a single array, because ``VectorAssembler`` would box every
        value, build a sparse vector and then convert it.
        """
        features = array(*(value.cast("double") for value in self.values()))
        nan_error = raise_error(
            "An input of the model is NaN; a missing value must be null"
        )
        validated = when(array_contains(VECTOR, math.nan), nan_error).otherwise(
            col(VECTOR)
        )
        metadata = {"ml_attr": {"num_attrs": len(self.names)}}
        df = encoded_df.withColumn(VECTOR, features).withColumn(
            VECTOR, array_to_vector(validated)
        )
        return df.withMetadata(VECTOR, metadata)


@dataclass(frozen=True)
class ModelMatrix:
    """A feature table of TRAIN, VALID and TEST rows, with the model inputs selected from it.

    ``encoded`` is the same table with its category code columns, if available without a lookup.
    """

    featured: DataFrame
    inputs: ModelInputs
    encoded: DataFrame | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """Keys, targets and features, excluding same-term grades. TEST targets are null."""
        targets = [
            when(~in_set(TEST), col(name)).alias(name) for name in ("completed", LABEL)
        ]
        encoded_df = (
            self.inputs.encode(self.featured) if self.encoded is None else self.encoded
        )
        return encoded_df.select(
            "set_type",
            *ROW_KEY,
            "student_id",
            "term_order",
            *targets,
            *self.inputs.names
        )

    def subset(self, *set_types: str) -> DataFrame:
        """Return the rows in the given dataset splits."""
        return self.rows.filter(in_set(*set_types))

    def of_training(self, agg_expr: Column) -> float | None:
        """Evaluate an aggregate expression over the TRAIN rows."""
        return self.featured.filter(in_set(TRAIN)).agg(agg_expr).first()[0]


def choose_inputs(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical feature names, standard ones before user-added ones."""
    numeric_cols = get_existing_columns(df, NUMERIC_INPUTS)
    categorical_cols = get_existing_columns(df, CATEGORIES)
    for name, data_type in df.drop(*numeric_cols).dtypes:
        if name.startswith(FEATURE_PREFIXES):
            (categorical_cols if data_type == "string" else numeric_cols).append(name)
    return numeric_cols, categorical_cols


def build_matrix(df: DataFrame, codes_df: DataFrame | None = None) -> ModelMatrix:
    """Select model inputs from a feature table and fit category codes on its TRAIN rows.

    Missing optional categorical columns are skipped. Pass ``codes_df`` if the codes can be
    obtained more cheaply than by computing the feature table.
    """
    numeric_cols, categorical_cols = choose_inputs(df)
    if codes_df is None:
        codes_df = fit_category_codes(df.filter(in_set(TRAIN)), categorical_cols)
    return ModelMatrix(
        df, ModelInputs(numeric_cols, categorical_cols, materialize(codes_df))
    )
