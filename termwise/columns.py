"""Shared column names, dataset split labels and column validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Values of ``set_type``: training rows, validation rows and rows to forecast.
TRAIN = "TRAIN"
VALID = "VALID"
TEST = "TEST"

LABEL = "completion_rate"

GRADES = ("gpa", "cpa")
CREDITS = ("registered", "completed")
SCORES = ("entry_score", "cutoff_score")

OPTIONAL_CATEGORIES = ("major", "priority_area", "faculty")
CATEGORIES = ("admit_method", "subject_group", *OPTIONAL_CATEGORIES)
# Numeric key for a row's combination of categorical values, used when preparing model input.
CATEGORY_KEY = "_category_key"

# A cleaned record is one term record joined to one admission.
RECORD_KEY = ("record_id", "admission_id")
# In tables that combine records and registrations, ``row_id`` holds the id of either.
ROW_KEY = ("row_id", "admission_id")
# Chronological sort key for a student's cleaned records.
HISTORY_ORDER = ("term_order", *RECORD_KEY)


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the order given."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``source``."""
    columns = list(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the required columns {missing}; it has {columns}"
        )
