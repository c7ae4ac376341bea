"""Student performance aggregates: overall, by segment, by intake cohort and by term."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from termwise.columns import CREDITS, GRADES
from termwise.functions import terms
from termwise.functions.bands import GPA_BANDS, category_text
from termwise.functions.credits import completion_pct, pooled_completion_pct
from termwise.functions.numbers import percent, round_half_even
from termwise.functions.statistics import count_distinct_students
from termwise.operators.cleaning import parse_numbers
from termwise.operators.joins import null_safe_join
from termwise.operators.shapes import (
    melt,
    sketch_salt,
    create_local_table,
    union_tables,
)

COMPLETION_TARGET_PCT = 80
# Theta sketches keep 2 ** 14 hashes: exact up to that many students, then 0.8% standard error.
SKETCH_BITS = 14

_SEGMENT_SCHEMA = "dimension string, segment string"


def overview(panel: DataFrame, target_pct: float = COMPLETION_TARGET_PCT) -> DataFrame:
    """Return one row of summary metrics, comparing completion (a ratio of sums) to its target."""
    return panel.agg(
        count("*").alias("n_records"),
        count_distinct_students().alias("n_students"),
        *_means(*CREDITS),
        pooled_completion_pct().alias("completion_pct"),
        (pooled_completion_pct() - target_pct).alias("gap_to_target"),
    )


def method_summary(panel: DataFrame) -> DataFrame:
    """Return the record count, mean credits and mean grades per admission method.

    Completion is computed from the rounded means so that readers can verify it from the table.
    """
    means = [
        round_half_even(avg(name), 2).alias(f"mean_{name}")
        for name in (*CREDITS, *GRADES)
    ]
    admit_method = category_text(col("admit_method")).alias("admit_method")
    summary = panel.groupBy(admit_method).agg(count("*").alias("n_records"), *means)
    return summary.withColumn(
        "completion_pct", round_half_even(_completion_pct_from_means(), 1)
    )


def segment_summary(panel: DataFrame) -> DataFrame:
    """Return mean credits and completion by method, intake year and GPA band (even if empty)."""
    segments = {
        "admit_method": category_text(col("admit_method")),
        "admit_year": col("admit_year").cast("string"),
        "gpa_band": GPA_BANDS.label(col("gpa")),
    }
    bands = [("gpa_band", band) for band in GPA_BANDS.labels]
    placeholder_df = create_local_table(panel.sparkSession, bands, _SEGMENT_SCHEMA)
    return (
        melt(panel, segments, "dimension", "segment", keep=CREDITS)
        .filter(col("segment").isNotNull())
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("dimension", "segment")
        .agg(count("registered").alias("n_records"), *_means(*CREDITS))
        .withColumn("completion_pct", round_half_even(_completion_pct_from_means(), 2))
    )


def term_trend(records: DataFrame) -> DataFrame:
    """Average the raw records per unnormalized term label. ``records`` may be a stream."""
    means = (
        parse_numbers(records.filter(col("term").isNotNull()), (*GRADES, *CREDITS))
        .withColumn("completion_pct", completion_pct())
        .groupBy("term")
        .agg(
            count("*").alias("n_records"), *_means(*GRADES, *CREDITS, "completion_pct")
        )
    )
    term_order = terms.term_order(col("term")).alias("term_order")
    return means.select("term", term_order, *means.drop("term").columns)


def with_study_time(panel: DataFrame) -> DataFrame:
    """Add ``terms_since_admission`` and ``years_since_admission``."""
    term = col("term")
    admit_year = col("admit_year")
    parsed_df = panel.withColumns(
        {"_year": terms.term_year(term), "_number": terms.term_no(term)}
    )
    elapsed_terms = terms.terms_since_admission(
        admit_year, col("_year"), col("_number")
    )
    study_time = {
        "terms_since_admission": elapsed_terms,
        "years_since_admission": terms.years_since_admission(admit_year),
    }
    return parsed_df.withColumns(study_time).drop("_year", "_number")


def cohort_progress(panel: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return retention and performance metrics per intake year and term since admission."""
    progress = (
        with_study_time(panel)
        .groupBy("admit_year", "terms_since_admission")
        .agg(
            count("*").alias("n_records"),
            count_distinct_students().alias("n_students"),
            pooled_completion_pct().alias("completion_pct"),
            *_means("gpa"),
        )
        .filter(col("terms_since_admission") > 0)
    )
    sizes = admissions.groupBy("admit_year").agg(
        count_distinct_students().alias("cohort_size")
    )
    return null_safe_join(progress, sizes, ["admit_year"]).select(
        "admit_year",
        "terms_since_admission",
        "n_records",
        "n_students",
        "cohort_size",
        percent(col("n_students"), col("cohort_size")).alias("enrolled_pct"),
        "completion_pct",
        "mean_gpa",
    )


def approx_student_counts(panel: DataFrame) -> DataFrame:
    """Estimate distinct students overall, per term and per method. Only sketches are shuffled."""
    segments = {
        "all": lit("all"),
        "term_order": col("term_order").cast("string"),
        "admit_method": category_text(col("admit_method")),
    }
    # Hash the IDs because the sketch ignores empty strings.
    student_hash = when(col("student_id").isNotNull(), xxhash64("student_id"))
    sketch = theta_sketch_agg("student", SKETCH_BITS)
    estimate = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    records = panel.withColumns({"student": student_hash, "is_record": lit(True)})
    placeholder_df = create_local_table(
        panel.sparkSession, [("all", "all")], _SEGMENT_SCHEMA
    )
    melted_df = melt(
        records, segments, "dimension", "segment", keep=["student", "is_record"]
    )
    return (
        union_tables([melted_df, placeholder_df])
        .select("*", sketch_salt())
        .groupBy("dimension", "segment", "part")
        .agg(count("is_record").alias("n_records"), sketch.alias("sketch"))
        .groupBy("dimension", "segment")
        .agg(F.sum("n_records").alias("n_records"), estimate.alias("n_students"))
    )


def _means(*columns: str) -> list[Column]:
    return [avg(name).alias(f"mean_{name}") for name in columns]


def _completion_pct_from_means() -> Column:
    return percent(col("mean_completed"), col("mean_registered"))
