"""Data quality metrics for missing, unparseable and duplicate data in the raw tables."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from termwise.functions.numbers import percent, round_half_even
from termwise.functions.terms import INVALID_TERM
from termwise.operators.cleaning import (
    select_panel_columns,
    join_admissions,
    has_credits,
    repair_records,
    cast_records,
    with_term_order,
)
from termwise.operators.shapes import aggregate_to_rows
from termwise.operators.splits import Calendar

# Strings that exports use for missing values. Whitespace and other malformed values count as filled.
MISSING_TEXTS = ("", "NaN")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Profile each column's data type, row count and missing values in a single pass."""
    n_rows = count("*")

    def profile_column(name: str, data_type: str) -> dict[str, Column]:
        string_col = col(f"`{name}`").cast("string")
        n_missing = count_if(string_col.isNull() | string_col.isin(*MISSING_TEXTS))
        return {
            "table_name": lit(table_name),
            "column_name": lit(name),
            "data_type": lit(data_type),
            "n_rows": n_rows,
            "n_filled": n_rows - n_missing,
            "n_missing": n_missing,
            "missing_pct": round_half_even(percent(n_missing, n_rows), 2),
        }

    return aggregate_to_rows(df, (profile_column(*column) for column in df.dtypes))


def missing_values(profile_df: DataFrame) -> DataFrame:
    """Return the profiled columns with missing values, highest missing percentage first."""
    incomplete_df = profile_df.filter(col("n_missing") > 0)
    report_df = incomplete_df.select(
        "table_name", "column_name", "n_missing", "missing_pct"
    )
    return report_df.orderBy(desc("missing_pct"), "table_name", "column_name")


def clean_with_metrics(
    records: DataFrame, admissions: DataFrame, observation: Observation
) -> DataFrame:
    """Build the cleaned panel; its first action observes ``n_unreadable_term`` and ``n_dropped``.

    Both are observed in the final stage, the only one where retried tasks are not double-counted.
    The join can fan out, so each record with an unparseable term is counted through a marker row
    that matches no admission.
    """
    is_marker = col("_is_twin")
    has_invalid_term = col("term_order") == INVALID_TERM
    marker_flags = explode(
        when(has_invalid_term, lit([False, True])).otherwise(lit([False]))
    )
    marked_df = (
        repair_records(records, keep_empty_terms=True)
        .withColumn("_is_twin", marker_flags)
        .withColumn("student_id", when(~is_marker, col("student_id")))
    )
    observed_df = join_admissions(marked_df, admissions).observe(
        observation,
        count_if(is_marker).alias("n_unreadable_term"),
        count_if(~is_marker & ~has_credits()).alias("n_dropped"),
    )
    return select_panel_columns(observed_df.filter(~is_marker & has_credits()))


def quality_counts(
    records: DataFrame, admissions: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Count the records that cleaning and splitting will warn about, drop or duplicate.

    Returns a single row. Both tables are aggregated to one row per student before the join.
    """
    n = col("n")
    n_kept = col("n_kept")
    term = col("term_order")
    term_counts_df = (
        with_term_order(cast_records(records))
        .groupBy("student_id", "term_order")
        .agg(
            count("*").alias("n"),
            count_if(col("registered") == 0).alias("n_zero"),
            count_if(has_credits()).alias("n_kept"),
        )
    )
    has_valid_key = col("student_id").isNotNull() & (term != INVALID_TERM)
    student_counts_df = term_counts_df.groupBy("student_id").agg(
        F.sum(n).alias("n"),
        F.sum("n_zero").alias("n_zero"),
        F.sum(n_kept).alias("n_kept"),
        F.sum(when(term == INVALID_TERM, n)).alias("n_unreadable"),
        F.sum(when(term > calendar.valid_term, n)).alias("n_late"),
        F.sum(when(has_valid_key, n - 1)).alias("n_repeated"),
    )
    admission_counts_df = admissions.groupBy("student_id").agg(
        count("*").alias("n_admissions")
    )
    fan_out = coalesce("n_admissions", lit(1))
    metrics = {
        "n_records": n,
        "n_unreadable_term": col("n_unreadable"),
        "n_after_validation": col("n_late"),
        "n_zero_credit": col("n_zero"),
        "n_without_admission": when(col("n_admissions").isNull(), n),
        "n_repeated": col("n_repeated"),
        "n_dropped": (n - n_kept) * fan_out,
        "n_clean": n_kept * fan_out,
    }
    return student_counts_df.join(admission_counts_df, "student_id", "left").agg(
        *(coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in metrics.items())
    )
