"""Risk classification of student terms, with distributions, transitions and outcomes."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit

from termwise.columns import CREDITS, GRADES, HISTORY_ORDER, RECORD_KEY
from termwise.functions.bands import (
    GPA_BANDS,
    GPA_GROUPS,
    RISK_BANDS,
    RISK_STATUSES,
    category_text,
    risk_status,
)
from termwise.functions.credits import (
    FRACTION_EPSILON,
    completion_pct,
    credit_ratio,
    pooled_completion_pct,
)
from termwise.functions.numbers import percent, round_half_even
from termwise.functions.statistics import count_distinct_students
from termwise.operators.joins import null_safe_join
from termwise.operators.sequences import (
    LongGroups,
    LookbackSpec,
    lag_name,
    with_lookback,
)
from termwise.operators.shapes import aggregate_to_rows, melt

NO_BAND = "none"


def with_bands(panel: DataFrame, include_zero: bool = False) -> DataFrame:
    """Add completion metrics, GPA bands, risk band and risk status to cleaned records.

    A GPA or completion of exactly 0 has no band, unless ``include_zero`` is set.
    """
    pct, gpa = col("completion_pct"), col("gpa")
    fraction = credit_ratio(col("completed"), col("registered"), FRACTION_EPSILON)
    return panel.withColumn("completion_pct", completion_pct()).withColumns(
        {
            "completion_fraction": fraction,
            "gpa_band": GPA_BANDS.label(gpa, include_zero),
            "gpa_group": GPA_GROUPS.label(gpa, include_zero),
            "risk_band": RISK_BANDS.label(pct, include_zero),
            "risk_status": risk_status(pct),
        }
    )


def high_risk_terms(banded_df: DataFrame) -> DataFrame:
    """Return the student terms in the high-risk band, with completion rounded to one decimal."""
    rounded_pct = round_half_even(col("completion_pct"), 1).alias("completion_pct")
    return banded_df.filter(col("risk_band") == "high").select(
        *RECORD_KEY, "student_id", "term_order", *GRADES, *CREDITS, rounded_pct
    )


def band_distribution(banded_df: DataFrame) -> DataFrame:
    """Return each risk band's row count and share of banded rows; ``'none'`` counts null bands."""
    band = col("risk_band")
    counts = {label: count_if(band == label) for label in RISK_BANDS.labels}
    rows = [(label, n, percent(n, count(band))) for label, n in counts.items()]
    rows.append((NO_BAND, count_if(band.isNull()), lit(None).cast("double")))
    return aggregate_to_rows(
        banded_df,
        (
            {"risk_band": lit(label), "n_records": n, "share_pct": pct}
            for label, n, pct in rows
        ),
    )


def band_crosstab(banded_df: DataFrame) -> DataFrame:
    """Compute the percentage of rows in each risk band per GPA group and per admission method."""
    band = col("risk_band")
    n_records = count("risk_band")
    segments = {
        "gpa_group": col("gpa_group"),
        "admit_method": category_text(col("admit_method")),
    }
    share_cols = [
        percent(count_if(band == label), n_records).alias(f"{label}_pct")
        for label in RISK_BANDS.labels
    ]
    return (
        melt(banded_df, segments, "dimension", "segment", keep=["risk_band"])
        .groupBy("dimension", "segment")
        .agg(n_records.alias("n_records"), *share_cols)
        .filter(col("segment").isNotNull() & (col("n_records") > 0))
    )


def status_transitions(
    banded_df: DataFrame, skewed_groups: LongGroups | None = None
) -> DataFrame:
    """Pair each row's risk status (``to_status``) with the previous row's (``from_status``)."""
    statuses = banded_df.select(
        "student_id", *HISTORY_ORDER, col("risk_status").alias("to_status")
    )
    spec = LookbackSpec(lags={"to_status": 1})
    lagged_df = with_lookback(
        statuses, ["student_id"], HISTORY_ORDER, spec, skewed_groups
    )
    return lagged_df.select(
        col(lag_name("to_status", 1)).alias("from_status"), "to_status"
    )


def count_transitions(transitions: DataFrame) -> DataFrame:
    """Count transitions for every pair of risk statuses, including pairs that never occur."""
    from_status = col("from_status")
    to_status = col("to_status")
    row_exprs = []
    for source, target in product(RISK_STATUSES, repeat=2):
        n_transitions = count_if((from_status == source) & (to_status == target))
        row_exprs.append(
            {
                "from_status": lit(source),
                "to_status": lit(target),
                "n_moves": n_transitions,
                "share_pct": percent(n_transitions, count_if(from_status == source)),
            }
        )
    return aggregate_to_rows(transitions, row_exprs)


def recovery_outcomes(features_df: DataFrame) -> DataFrame:
    """Aggregate outcomes of non-first terms by prior failure, aggressive recovery and overload."""
    overloaded = (col("load_factor") > 1).cast("int").alias("overloaded")
    n_high_risk = count_if(risk_status(completion_pct()) == "high")
    return (
        features_df.filter(col("first_term_flag") == 0)
        .groupBy("failed_last_term", "aggressive_recovery", overloaded)
        .agg(
            count("*").alias("n_records"),
            count_distinct_students().alias("n_students"),
            pooled_completion_pct().alias("completion_pct"),
            percent(n_high_risk, count("*")).alias("high_risk_pct"),
            avg("gpa").alias("mean_gpa"),
        )
    )


def early_warnings(forecasts: DataFrame, standings: DataFrame) -> DataFrame:
    """Add predicted and last known risk status to forecasts, and flag students newly at risk."""
    last_status_df = standings.select(
        "student_id", col("risk_status").alias("last_status")
    )
    pred_status_df = (
        forecasts.filter(col("registered") > 0)
        .withColumn("pred_pct", percent(col("pred_completed"), col("registered")))
        .withColumn("pred_status", risk_status(col("pred_pct")))
    )
    is_newly_at_risk = col("last_status").eqNullSafe("stable") & (
        col("pred_status") != "stable"
    )
    return null_safe_join(pred_status_df, last_status_df, ["student_id"]).withColumn(
        "newly_at_risk", is_newly_at_risk
    )
