"""Admission counts by admission method, subject group and intake year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, when

from termwise.functions.numbers import percent, round_half_even
from termwise.operators.joins import null_safe_join
from termwise.operators.sequences import rank_rows
from termwise.operators.shapes import melt

# Admission method codes for the national entrance exam, before and after it was renumbered.
NATIONAL_EXAM_ROUTES = ("1", "100")


def filter_national_exam(admissions: DataFrame) -> DataFrame:
    """Filter to national exam admissions, whose scores are all on the same scale."""
    return admissions.filter(col("admit_method").isin(*NATIONAL_EXAM_ROUTES))


def value_counts(admissions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value in each column.

    ``list_order`` ranks intake years in ascending order and other values by descending count.
    """
    string_cols = {name: col(name).cast("string") for name in columns}
    counts = (
        melt(admissions, string_cols, "column_name", "category")
        .dropna()
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_admissions"))
    )
    year = when(col("column_name") == "admit_year", col("category").try_cast("int"))
    sort_keys = [year, desc("n_admissions"), "category"]
    return rank_rows(counts, sort_keys, "list_order", within=["column_name"])


def intake_mix(admissions: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each category's count and percentage share within its intake year."""
    keys = ["dimension", "admit_year"]
    counts = (
        melt(admissions, dimensions, "dimension", "category", keep=["admit_year"])
        .dropna()
        .groupBy(*keys, "category")
        .agg(count("*").alias("n_admissions"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("n_admissions").alias("total"))
    share = round_half_even(percent(col("n_admissions"), col("total")), 1)
    return null_safe_join(counts, totals, keys).select(
        *counts.columns, share.alias("share_pct")
    )


def rank_by_yearly_intake(admissions: DataFrame, column: str) -> DataFrame:
    """Rank a column's values by their mean intake over the years in which they occur."""
    n_years = count_distinct("admit_year")
    means = (
        admissions.dropna(subset=["admit_year", column])
        .groupBy(column)
        .agg(
            n_years.alias("n_years"), (count("*") / n_years).alias("mean_yearly_count")
        )
    )
    return rank_rows(means, [desc("mean_yearly_count"), column], "group_rank")
