"""Training, validation and test splits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from termwise.columns import TEST, TRAIN, VALID
from termwise.functions.draws import uniform
from termwise.operators.cleaning import FORECAST_TERM
from termwise.operators.shapes import union_tables

SEED = 42
VALIDATION_FRACTION = 0.2


@dataclass(frozen=True)
class Calendar:
    """The training cutoff, validation term and forecast term."""

    last_train_term: int = 20231
    valid_term: int = 20232
    coming_term: str = FORECAST_TERM

    def __post_init__(self) -> None:
        if self.valid_term <= self.last_train_term:
            raise ValueError(
                "The validation term must come after the last training term"
            )


def split_by_term(panel: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Tag records as TRAIN or VALID in ``set_type`` and filter out all other terms.

    Unparseable terms sort first, so they are assigned to the training set.
    """
    term = col("term_order")
    last_train_term = calendar.last_train_term
    # Spark pushes this filter down to the scan and re-parses the label for each use of ``term``.
    is_train_or_valid = greatest(term, lit(last_train_term)).isin(
        last_train_term, calendar.valid_term
    )
    set_type = when(term <= last_train_term, TRAIN).otherwise(VALID)
    return panel.filter(is_train_or_valid).withColumn("set_type", set_type)


def random_set_type(
    keys: Sequence[str], valid_fraction: float = VALIDATION_FRACTION, seed: int = SEED
) -> Column:
    """Return VALID for a random ``valid_fraction`` of the rows and TRAIN for the rest.

    The assignment depends only on the seed and the row's key, not on order or partitioning.
    """
    return when(uniform(seed, *keys) < valid_fraction, VALID).otherwise(TRAIN)


def union_sets(tagged_records: DataFrame, scoring_rows: DataFrame) -> DataFrame:
    """Union the tagged records and TEST rows so that later rows can use earlier history.

    ``row_id`` holds the record ID or the registration ID.
    """
    records_df = tagged_records.withColumnRenamed("record_id", "row_id")
    scoring_df = scoring_rows.withColumnRenamed("registration_id", "row_id")
    combined_df = union_tables(
        [records_df, scoring_df.withColumn("set_type", lit(TEST))]
    )
    return combined_df.select("set_type", *records_df.drop("set_type").columns)


def in_set(*set_types: str) -> Column:
    """Return a predicate matching rows whose ``set_type`` is in ``set_types``."""
    return col("set_type").isin(*set_types)
