"""Update a feature table incrementally, without a full recompute."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from termwise.columns import CREDITS, GRADES, HISTORY_ORDER
from termwise.operators.features import add_features, find_skewed_students
from termwise.operators.joins import (
    broadcast_if_small,
    build_key_prefilter,
    null_safe_join,
)
from termwise.operators.sequences import LongGroups
from termwise.workspace import materialize

_CONTENT_COLUMNS = ("student_id", "term", *GRADES, *CREDITS)
# This many rows per history add negligible load to a task. Excluding them from skew detection
# lets Parquet skip row groups that hold only short histories, using a filter on ``term_number``.
_UNCOUNTED_ROWS = 100


class RecordIdConflictError(ValueError):
    """Raised when an incoming batch reuses an existing ``record_id`` for a different record."""


def require_consistent_ids(incoming_df: DataFrame, existing_df: DataFrame) -> None:
    """Raise an error if an incoming ``record_id`` already exists with different content."""
    existing_content_df = existing_df.select(
        "record_id", struct(*_CONTENT_COLUMNS).alias("saved")
    )
    incoming_content_df = incoming_df.select(
        "record_id", struct(*_CONTENT_COLUMNS).alias("delivered")
    )
    conflict = (
        incoming_content_df.join(existing_content_df, "record_id")
        .filter(col("saved") != col("delivered"))
        .first()
    )
    if conflict:
        raise RecordIdConflictError(
            f"Record {conflict.record_id} is saved as {tuple(conflict.saved)} but was delivered as "
            f"{tuple(conflict.delivered)}. Every line needs an id of its own, also a correction."
        )


def filter_new_records(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming cleaned records that are not yet in the existing table.

    Matches on ``record_id`` only, since admission ids may change between exports.
    """
    if existing_df.isEmpty():
        return incoming_df
    return incoming_df.join(existing_df, "record_id", "left_anti")


def changed_features(
    new_df: DataFrame,
    existing_df: DataFrame,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Compute the feature rows to upsert when adding ``new_df`` to ``existing_df``.

    These are the new rows and all later rows in the same histories. Other students' rows
    are not recomputed. ``store`` materializes the list of skewed students with new rows.
    """
    sort_key = struct(*HISTORY_ORDER)
    first_new_key = F.min(when(col("_is_new"), sort_key))
    old_df = existing_df.select(*new_df.columns, lit(False).alias("_is_new"))
    combined_df = old_df.unionByName(new_df.withColumn("_is_new", lit(True)))
    skewed_groups = find_skewed_students(
        new_df, existing_df.filter(col("term_number") > _UNCOUNTED_ROWS)
    )

    # For non-skewed students, finding the first new row reuses the shuffle that the features need.
    non_skewed_df = (
        combined_df.filter(~skewed_groups.rows) if skewed_groups.exist else combined_df
    )
    marked_df = non_skewed_df.withColumn(
        "_first_new", first_new_key.over(Window.partitionBy("student_id"))
    )
    histories = marked_df.filter(col("_first_new").isNotNull())
    features_df = add_features(histories, long=LongGroups(lit(False), n_runs=0))
    if skewed_groups.exist:
        first_new_df = (
            new_df.filter(skewed_groups.rows).groupBy("student_id").agg(F.min(sort_key))
        )
        affected_df = store(first_new_df.toDF("student_id", "_first_new"))
        # Student id filters push down to Parquet; the hash filter in ``skewed_groups.rows`` cannot.
        skewed_df = combined_df.filter(skewed_groups.rows).transform(
            build_key_prefilter(affected_df, "student_id")
        )
        histories = null_safe_join(
            skewed_df, broadcast_if_small(affected_df), ["student_id"], "inner"
        )
        skewed_features_df = add_features(
            histories, long=LongGroups(lit(True), skewed_groups.n_runs)
        )
        features_df = features_df.unionByName(skewed_features_df)
    return features_df.filter(sort_key >= col("_first_new")).select(
        *existing_df.columns
    )
