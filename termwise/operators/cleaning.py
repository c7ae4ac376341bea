"""Cleaning of raw registrar strings into a typed panel with one row per record and admission."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit

from termwise.columns import (
    CATEGORIES,
    CATEGORY_KEY,
    CREDITS,
    GRADES,
    LABEL,
    SCORES,
    get_existing_columns,
)
from termwise.functions.credits import completion_rate
from termwise.functions.numbers import clamp, parse_credits, parse_number
from termwise.functions.terms import term_order

MAX_GRADE = 4.0
FORECAST_TERM = "HK1 2024-2025"

_PANEL_COLUMNS = (
    "admission_id",
    "student_id",
    "term",
    "term_order",
    *GRADES,
    *CREDITS,
    "admit_year",
    *CATEGORIES,
    CATEGORY_KEY,
    *SCORES,
    LABEL,
    "admission_gap",
)


def parse_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as numbers without further cleaning; invalid values become null."""
    return df.withColumns({name: parse_number(col(name)) for name in columns})


def cast_records(records: DataFrame) -> DataFrame:
    """Parse grades as numbers and credits as integers, without correcting their values."""
    credits = {name: parse_credits(col(name)) for name in CREDITS}
    return parse_numbers(records, GRADES).withColumns(credits)


def with_term_order(df: DataFrame) -> DataFrame:
    """Add ``term_order``, a sort key derived from the ``term`` label."""
    return df.withColumn("term_order", term_order(col("term")))


def has_credits() -> Column:
    """Return a predicate matching typed records in which the student registered for credits."""
    return col("registered") > 0


def repair_records(records: DataFrame, keep_empty_terms: bool = False) -> DataFrame:
    """Cast raw records, clamp out-of-range values and add the completion rate.

    Grades are clamped to [0, 4] and completed credits are capped at registered credits.
    """
    typed_df = with_term_order(cast_records(records))
    if not keep_empty_terms:
        typed_df = typed_df.filter(has_credits())
    clamped_cols = {name: clamp(col(name), 0.0, MAX_GRADE) for name in GRADES}
    clamped_cols["completed"] = least("completed", "registered")
    rate = completion_rate(col("completed"), col("registered"))
    return typed_df.withColumns(clamped_cols).withColumn(LABEL, rate)


def admission_gap() -> Column:
    """Return the student's entry score minus the cutoff score."""
    return col("entry_score") - col("cutoff_score")


def join_admissions(df: DataFrame, admissions: DataFrame) -> DataFrame:
    """Left join each row to all of its student's admissions; unmatched rows get nulls.

    The admissions table grows with the student count, so there is no broadcast hint. Adaptive
    query execution splits partitions that are skewed by a frequent ``student_id``.
    """
    typed_df = parse_numbers(admissions, SCORES).withColumn(
        "admission_gap", admission_gap()
    )
    return df.join(typed_df, "student_id", "left")


def clean_records(
    records: DataFrame, admissions: DataFrame, keep_empty_terms: bool = False
) -> DataFrame:
    """Build the panel by cleaning records and joining admissions. ``records`` may be a stream."""
    return select_panel_columns(
        join_admissions(repair_records(records, keep_empty_terms), admissions)
    )


def select_panel_columns(joined_df: DataFrame) -> DataFrame:
    """Select the panel columns from cleaned records already joined to admissions."""
    return joined_df.select(
        "record_id", *get_existing_columns(joined_df, _PANEL_COLUMNS)
    )


def clean_registrations(
    registrations: DataFrame, admissions: DataFrame, term: str | None = FORECAST_TERM
) -> DataFrame:
    """Conform registrations to the cleaned record schema, setting unknown outcomes to 0.

    No rows are dropped. Every row is assigned to ``term``; pass None to keep the original labels.
    """
    conformed_df = registrations.withColumns(
        {
            "term": col("term") if term is None else lit(term),
            "gpa": lit(0.0),
            "cpa": lit(0.0),
            "registered": parse_credits(col("registered")),
            "completed": lit(0).cast("long"),
        }
    )
    joined_df = join_admissions(with_term_order(conformed_df), admissions)
    return joined_df.select(
        "registration_id", *get_existing_columns(joined_df, _PANEL_COLUMNS)
    )
