"""Point-in-time student features, computed as of the start of each term.

To avoid leakage, no feature reads the grades or completed credits of its own or any later row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from termwise.columns import (
    CATEGORIES,
    CREDITS,
    HISTORY_ORDER,
    ROW_KEY,
    TEST,
    get_existing_columns,
)
from termwise.functions.bands import category_text
from termwise.functions.credits import credit_ratio
from termwise.functions.numbers import parse_credits
from termwise.functions.statistics import slope, sample_stddev
from termwise.functions.terms import AS_OF_YEAR, term_order, years_since_admission
from termwise.operators.cleaning import admission_gap, repair_records
from termwise.operators.joins import null_safe_join
from termwise.operators.sequences import (
    POSITION,
    LongGroups,
    LookbackSpec,
    lag_name,
    with_lookback,
    next_row_lookback,
    total_name,
)
from termwise.operators.shapes import union_tables
from termwise.operators.splits import Calendar, in_set, split_by_term

ADMISSION_FEATURES = ("admission_gap", "years_since_admission")
LAG_FEATURES = (
    "term_number",
    "prev_gpa",
    "prev_cpa",
    "prev_completed",
    "prev_registered",
    "grade_momentum",
    "prev_completion_rate",
    "first_term_flag",
    "failed_last_term",
    "aggressive_recovery",
)
TREND_FEATURES = ("gpa_trend_slope", "gpa_volatility")
CREDIT_FEATURES = (
    "total_credits_failed",
    "accumulated_fail_ratio",
    "credit_velocity",
    "expected_credits",
    "load_factor",
)
HISTORY_FEATURES = (*LAG_FEATURES, *TREND_FEATURES, *CREDIT_FEATURES)
FEATURES = (*ADMISSION_FEATURES, *HISTORY_FEATURES)

# Lookback window sizes, in rows, for trend, volatility and capacity.
SLOPE_TERMS = 3
VOLATILITY_TERMS = 4
CAPACITY_TERMS = 5
# Sentinel for a previous grade that is null or does not exist.
NO_GRADE = -1.0

_HISTORY_LOOKBACK = LookbackSpec(
    lags={
        "gpa": VOLATILITY_TERMS,
        "cpa": 1,
        "registered": 1,
        "completed": CAPACITY_TERMS,
    },
    totals=CREDITS,
)


def add_features(
    panel: DataFrame,
    order_by: Sequence[Column | str] = HISTORY_ORDER,
    long: LongGroups | None = None,
    as_of_year: int = AS_OF_YEAR,
    first_term_capacity: float = 0.0,
) -> DataFrame:
    """Add all ``FEATURES`` to cleaned rows and fill missing categories with a placeholder.

    Args:
        panel: Cleaned records, optionally unioned with scoring rows.
        order_by: Sort order within a history. Use :func:`stacked_order` if there are scoring rows.
        long: The result of :func:`find_skewed_students` for the source tables of ``panel``.
            If omitted, ``panel`` is evaluated one extra time to detect skew.
        as_of_year: Reference year for ``years_since_admission``.
        first_term_capacity: Assumed credit capacity of a student with no history.
            With 0, a first term's ``load_factor`` is a billion times its registered credits.
    """
    enriched_df = add_admission_features(panel, as_of_year)
    return add_history_features(enriched_df, order_by, long, first_term_capacity)


def add_admission_features(df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Add ``ADMISSION_FEATURES`` and fill missing categories with a placeholder."""
    category_cols = {
        name: category_text(col(name)) for name in get_existing_columns(df, CATEGORIES)
    }
    return df.withColumns(category_cols | _admission_features(as_of_year))


def derived_features(as_of_year: int = AS_OF_YEAR) -> dict[str, Column]:
    """Return the ``FEATURES`` that can be derived from the same row and so need not be stored."""
    prev_cols = map(col, ("prev_gpa", "prev_cpa", "prev_completed", "prev_registered"))
    expected = {"expected_credits": _expected_credits(col("accumulated_fail_ratio"))}
    return (
        _admission_features(as_of_year) | _previous_term_features(*prev_cols) | expected
    )


def add_history_features(
    df: DataFrame,
    order_by: Sequence[Column | str] = HISTORY_ORDER,
    long: LongGroups | None = None,
    first_term_capacity: float = 0.0,
) -> DataFrame:
    """Add ``HISTORY_FEATURES`` to a DataFrame with grade and credit columns.

    A history is all rows of one ``student_id``, with no length limit; null ids form one history.
    "Previous" means the preceding row, even if terms were skipped or repeated.
    """
    return _add_lookback_features(
        with_lookback(df, ["student_id"], order_by, _HISTORY_LOOKBACK, long),
        first_term_capacity,
    )


def find_skewed_students(*dfs: DataFrame) -> LongGroups:
    """Find ``student_id`` values with very high row counts in ``dfs``, reading only that column."""
    return LongGroups.find(
        union_tables(df.select("student_id") for df in dfs), ["student_id"]
    )


def stacked_order() -> list[Column | str]:
    """Return the history sort order that puts scoring rows after the records of the same term."""
    return ["term_order", in_set(TEST), *ROW_KEY]


def summarize_histories(
    panel: DataFrame,
    order_by: Sequence[str] = HISTORY_ORDER,
    position: str | None = None,
) -> DataFrame:
    """Return one row per student with the lookback values needed for next-term features.

    If a column already holds 1-based row numbers per history, pass its name as ``position``.
    Otherwise ``panel`` is sorted by ``order_by`` and read several times, so materialize it first.
    """
    if position is None:
        records = panel.select("student_id", *order_by, *_HISTORY_LOOKBACK.lags)
        panel = with_lookback(records, ["student_id"], order_by, LookbackSpec())
        position = POSITION
    return next_row_lookback(panel, ["student_id"], position, _HISTORY_LOOKBACK)


def add_next_term_features(
    scoring_df: DataFrame,
    histories: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    first_term_capacity: float = 0.0,
) -> DataFrame:
    """Add ``FEATURES`` from the output of :func:`summarize_histories`.

    Each row is treated as the next one in its student's history, so rows are independent and
    ``scoring_df`` may be a streaming DataFrame.
    """
    defaults = {
        POSITION: 1,
        **{total_name(name): 0 for name in _HISTORY_LOOKBACK.totals},
    }
    lookback_df = null_safe_join(
        add_admission_features(scoring_df, as_of_year), histories, ["student_id"]
    )
    return _add_lookback_features(lookback_df.fillna(defaults), first_term_capacity)


def expected_credits(
    records: DataFrame,
    admissions: DataFrame,
    registrations: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Compute ``accumulated_fail_ratio`` and ``expected_credits`` for each raw registration.

    Both need only sums, so each student's records are pre-aggregated before the shuffle into
    one row that sorts ahead of the student's registrations.
    """
    is_history = col("term_order") <= term_order(lit(calendar.coming_term))
    totals_df = (
        split_by_term(repair_records(records), calendar)
        .groupBy("student_id")
        .agg(*(F.sum(when(is_history, col(name))).alias(name) for name in CREDITS))
    )
    registered = parse_credits(col("registered")).alias("registered")
    upcoming_df = registrations.select("student_id", "registration_id", registered)
    admission_keys_df = admissions.select("student_id", "admission_id").hint("merge")
    lookback_df = with_lookback(
        union_tables([totals_df, upcoming_df]).join(
            admission_keys_df, "student_id", "left"
        ),
        ["student_id"],
        ["registration_id", "admission_id"],
        LookbackSpec(totals=CREDITS),
        find_skewed_students(registrations, admissions),
    )
    features = _credit_features(first_term_capacity=0.0)
    return lookback_df.filter(col("registration_id").isNotNull()).select(
        "registration_id",
        "admission_id",
        "student_id",
        "registered",
        *(
            features[name].alias(name)
            for name in ("accumulated_fail_ratio", "expected_credits")
        ),
    )


def _admission_features(as_of_year: int) -> dict[str, Column]:
    return {
        "admission_gap": admission_gap(),
        "years_since_admission": years_since_admission(col("admit_year"), as_of_year),
    }


def _add_lookback_features(
    lookback_df: DataFrame, first_term_capacity: float
) -> DataFrame:
    features = (
        _lag_features() | _trend_features() | _credit_features(first_term_capacity)
    )
    return lookback_df.withColumns(features).drop(*_HISTORY_LOOKBACK.columns)


def _lag_or_default(column: str, default: float, offset: int = 1) -> Column:
    return coalesce(lag_name(column, offset), lit(default))


def _lag_features() -> dict[str, Column]:
    prev_gpa = _lag_or_default("gpa", NO_GRADE)
    prev_cpa = _lag_or_default("cpa", NO_GRADE)
    prev_completed = _lag_or_default("completed", 0)
    prev_registered = _lag_or_default("registered", 0)
    return {
        "term_number": col(POSITION),
        "prev_gpa": prev_gpa,
        "prev_cpa": prev_cpa,
        "prev_completed": prev_completed,
        "prev_registered": prev_registered,
        **_previous_term_features(prev_gpa, prev_cpa, prev_completed, prev_registered),
    }


def _previous_term_features(
    prev_gpa: Column, prev_cpa: Column, prev_completed: Column, prev_registered: Column
) -> dict[str, Column]:
    has_failed = prev_completed < prev_registered
    return {
        "grade_momentum": prev_gpa - prev_cpa,
        "prev_completion_rate": credit_ratio(prev_completed, prev_registered),
        "first_term_flag": (prev_registered == 0).cast("int"),
        "failed_last_term": has_failed.cast("int"),
        "aggressive_recovery": (
            has_failed & (col("registered") > prev_registered)
        ).cast("int"),
    }


def _trend_features() -> dict[str, Column]:
    gpas_oldest_first = [
        col(lag_name("gpa", offset)) for offset in range(VOLATILITY_TERMS, 0, -1)
    ]
    return {
        "gpa_trend_slope": slope(gpas_oldest_first[-SLOPE_TERMS:]),
        "gpa_volatility": sample_stddev(gpas_oldest_first),
    }


def _credit_features(first_term_capacity: float) -> dict[str, Column]:
    position = col(POSITION)
    registered = col("registered")
    attempted = col(total_name("registered"))
    earned = col(total_name("completed"))
    failed = attempted - earned
    fail_ratio = credit_ratio(failed, attempted)
    rolling_sum = sum(
        _lag_or_default("completed", 0, offset)
        for offset in range(1, CAPACITY_TERMS + 1)
    )
    rolling_mean = rolling_sum / least(position, lit(CAPACITY_TERMS))
    capacity = when(position == 1, first_term_capacity).otherwise(rolling_mean)
    return {
        "total_credits_failed": failed,
        "accumulated_fail_ratio": fail_ratio,
        "credit_velocity": earned / position,
        "expected_credits": _expected_credits(fail_ratio),
        "load_factor": credit_ratio(registered, capacity),
    }


def _expected_credits(fail_ratio: Column) -> Column:
    return col("registered") * (1 - fail_ratio)
