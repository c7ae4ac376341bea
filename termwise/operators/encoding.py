"""Ordinal encoding of categorical columns. Lookup tables are DataFrames, so any size works."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termwise.functions.bands import category_text
from termwise.operators.joins import broadcast_if_small, null_safe_join
from termwise.operators.sequences import rank_rows
from termwise.operators.shapes import melt

CODES_SCHEMA = "column_name string, category string, code int"
UNSEEN_CODE = -1


def code_name(column: str) -> str:
    """Return the name of the encoded column for a categorical column."""
    return f"{column}_code"


def fit_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's distinct values, in code point order."""
    distinct_df = melt_categories(df, columns).distinct()
    ranked_df = rank_rows(distinct_df, ["category"], "rank", within=["column_name"])
    return ranked_df.select("column_name", "category", (col("rank") - 1).alias("code"))


def encode_categories(
    df: DataFrame, codes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a code column for each categorical column; values not found in ``codes`` get -1."""
    codes = broadcast_if_small(codes)
    encoded_df = df.withColumns(
        {column: category_text(col(column)) for column in columns}
    )
    for column in columns:
        lookup = codes.filter(col("column_name") == column).select(
            col("category").alias(column), col("code").alias(code_name(column))
        )
        encoded_df = null_safe_join(encoded_df, lookup, [column])
    return encoded_df.fillna(UNSEEN_CODE, [code_name(column) for column in columns])


def melt_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot categorical columns into ``column_name`` and a string ``category``."""
    string_cols = {column: category_text(col(column)) for column in columns}
    return melt(df, string_cols, "column_name", "category")
