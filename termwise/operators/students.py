"""Student-level views: current standings, transcripts and a preview of the panel."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
)

from termwise.columns import CREDITS, GRADES, HISTORY_ORDER, RECORD_KEY
from termwise.functions.bands import risk_status
from termwise.functions.credits import completion_pct
from termwise.functions.numbers import round_half_even
from termwise.operators.cleaning import join_admissions, repair_records
from termwise.operators.sequences import (
    POSITION,
    LongGroups,
    LookbackSpec,
    with_lookback,
)

PREVIEW_ROWS = 10


def latest_standings(records: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return each student's latest cleaned record, with completion percentage and risk status.

    Both raw tables are deduplicated to one row per student before they are shuffled and joined.
    """
    repaired_df = repair_records(records).select(
        "student_id", "term_order", "record_id", *GRADES, *CREDITS
    )
    latest_df = join_admissions(
        _last_per_student(repaired_df, ["term_order", "record_id"]),
        _last_per_student(
            admissions.select(
                "student_id",
                "admission_id",
                "admit_year",
                "entry_score",
                "cutoff_score",
            ),
            ["admission_id"],
        ),
    )
    return latest_df.select(
        "student_id",
        *RECORD_KEY,
        "term_order",
        "admit_year",
        "entry_score",
        *GRADES,
        *CREDITS,
        completion_pct().alias("completion_pct"),
        risk_status(completion_pct()).alias("risk_status"),
    )


def _last_per_student(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    values = struct(*df.drop("student_id").columns)
    return (
        df.filter(col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(max_by(values, struct(*order_by)).alias("last"))
        .select("student_id", "last.*")
    )


def newer_standings(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return incoming standings that are newer than the stored ones or belong to new students."""
    sort_key = struct(*HISTORY_ORDER)
    stored_keys_df = stored_df.select("student_id", sort_key.alias("stored_place"))
    is_newer = col("stored_place").isNull() | (sort_key > col("stored_place"))
    return (
        incoming_df.join(stored_keys_df, "student_id", "left")
        .filter(is_newer)
        .select(*incoming_df.columns)
    )


def transcripts(panel: DataFrame, skewed_groups: LongGroups | None = None) -> DataFrame:
    """Return each student's cleaned records, numbered from 1 in term order."""
    output_cols = ("term", *GRADES, *CREDITS)
    history_df = panel.select("student_id", *HISTORY_ORDER, *output_cols).filter(
        isnotnull("student_id")
    )
    numbered_df = with_lookback(
        history_df, ["student_id"], HISTORY_ORDER, LookbackSpec(), skewed_groups
    )
    return numbered_df.select(
        "student_id",
        col(POSITION).alias("term_number"),
        *output_cols,
        round_half_even(completion_pct(), 1).alias("completion_pct"),
    )


def preview_panel(
    records: DataFrame, admissions: DataFrame, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first and last ``n`` rows of the cleaned panel in student and term order.

    Every record yields at least one panel row, so only the first and last ``n`` are joined.
    """
    repaired_df = repair_records(records)
    order_by = ("student_id", *HISTORY_ORDER)

    def take_rows(side: str, sort_fn: Callable[[str], Column]) -> DataFrame:
        sort_cols = [sort_fn(name) for name in order_by]
        joined_df = join_admissions(
            repaired_df.orderBy(*sort_cols[:-1]).limit(n), admissions
        )
        return joined_df.orderBy(*sort_cols).limit(n).withColumn("side", lit(side))

    preview_df = take_rows("head", asc_nulls_last).unionByName(
        take_rows("tail", desc_nulls_first)
    )
    window = Window.partitionBy("side").orderBy(*map(asc_nulls_last, order_by))
    list_order = row_number().over(window).alias("list_order")
    return preview_df.select(
        "side", list_order, *RECORD_KEY, "student_id", "term_order", *CREDITS
    )
