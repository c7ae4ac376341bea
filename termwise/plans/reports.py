"""Reports on intakes, cohorts, students and risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termwise.columns import CREDITS, GRADES, RECORD_KEY
from termwise.functions.credits import completion_pct
from termwise.operators import admissions, cohorts, risk, students
from termwise.operators.distributions import histograms
from termwise.operators.quantiles import count_values
from termwise.operators.shapes import melt
from termwise.plans.loading import DataFolder
from termwise.sources.reports import OutputFolder
from termwise.sources.tables import ADMISSIONS, RECORDS
from termwise.workspace import materialize

OVERVIEW_BINS = {"registered": 30, "completed": 30, "gpa": 40, "cpa": 40}


def admission_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions by method, by subject group and by intake year."""
    columns = ("admit_method", "subject_group", "admit_year")
    return admissions.value_counts(ADMISSIONS.read(spark, data_dir), columns)


def cohort_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each intake year by admission method and by subject group."""
    dimensions = ("admit_method", "subject_group")
    return admissions.intake_mix(ADMISSIONS.read(spark, data_dir), dimensions)


def subject_group_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subject groups by their mean intake in the years in which they occur."""
    return admissions.rank_by_yearly_intake(
        ADMISSIONS.read(spark, data_dir), "subject_group"
    )


def overview_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the cleaned panel's key metrics against the completion target.

    The underlying distributions are written to the ``histograms`` and ``method_summary`` reports.
    """
    report_cols = ("student_id", "admit_method", *GRADES, *CREDITS)
    panel_df = materialize(DataFolder(spark, data_dir).panel().select(*report_cols))
    reports = {
        "histograms": _histograms(panel_df).orderBy("series", "bin"),
        "method_summary": cohorts.method_summary(panel_df).orderBy("admit_method"),
    }
    OutputFolder(spark, output_dir).write_reports(reports)
    return cohorts.overview(panel_df)


def cleaned_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-width histograms of the cleaned credits (30 bins) and grades (40 bins)."""
    return _histograms(DataFolder(spark, data_dir).panel())


def _histograms(panel_df: DataFrame) -> DataFrame:
    return histograms(
        count_values(melt(panel_df, list(OVERVIEW_BINS), "series", "value")),
        OVERVIEW_BINS,
    )


def approx_student_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student counts overall, per term and per admission method."""
    return cohorts.approx_student_counts(DataFolder(spark, data_dir).panel())


def method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare admission methods by volume, mean credits, mean grades and completion."""
    return cohorts.method_summary(DataFolder(spark, data_dir).panel())


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean credits and completion by admission method, intake year and grade band."""
    return cohorts.segment_summary(DataFolder(spark, data_dir).panel())


def term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean grades, credits and completion per term from the raw records."""
    return cohorts.term_trend(RECORDS.read(spark, data_dir))


def cohort_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort's retention and performance by term."""
    data = DataFolder(spark, data_dir)
    return cohorts.cohort_progress(data.panel(), data.admissions)


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last ten rows of the cleaned panel, ordered by student and term."""
    data = DataFolder(spark, data_dir)
    return students.preview_panel(data.records, data.admissions)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's latest record, with its completion and risk status."""
    data = DataFolder(spark, data_dir)
    return students.latest_standings(data.records, data.admissions)


def student_history(
    spark: SparkSession, data_dir: str, student_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return all transcripts, or only those of ``student_ids``, ordered by student and term.

    The ``student_ids`` filter is pushed down to both table scans. Unfiltered output is not sorted.
    """
    data = DataFolder(spark, data_dir)
    if student_ids is None:
        return data.roster.along_histories(
            lambda subset, skew: students.transcripts(subset.panel(), skew)
        )
    student_filter = col("student_id").isin(list(student_ids))
    transcripts_df = students.transcripts(data.panel().filter(student_filter))
    return transcripts_df.orderBy("student_id", "term_number")


def completion_bands(
    spark: SparkSession, data_dir: str, include_zero: bool = False
) -> DataFrame:
    """Label every cleaned record with its completion, grade bands, risk band and risk status."""
    return _load_banded_panel(spark, data_dir, include_zero).select(
        *RECORD_KEY,
        "student_id",
        "completion_pct",
        "completion_fraction",
        "gpa_band",
        "gpa_group",
        "risk_band",
        "risk_status",
    )


def risk_distribution(
    spark: SparkSession, data_dir: str, include_zero: bool = False
) -> DataFrame:
    """Count student terms per risk band, with each band's share."""
    return risk.band_distribution(_load_banded_panel(spark, data_dir, include_zero))


def risk_crosstab(
    spark: SparkSession, data_dir: str, include_zero: bool = False
) -> DataFrame:
    """Cross-tabulate risk bands by grade group and by admission method."""
    return risk.band_crosstab(_load_banded_panel(spark, data_dir, include_zero))


def high_risk_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    include_zero: bool = False,
) -> DataFrame:
    """List the student terms in the high-risk band, and export them, lowest completion first.

    Terms with zero completed credits have no band; set ``include_zero`` to include them.
    """
    banded_df = _load_banded_panel(spark, data_dir, include_zero)
    high_risk_df = materialize(risk.high_risk_terms(banded_df))
    sorted_df = high_risk_df.orderBy(completion_pct(), *RECORD_KEY)
    OutputFolder(spark, output_dir).write_reports({"high_risk_terms": sorted_df})
    return high_risk_df


def _load_banded_panel(
    spark: SparkSession, data_dir: str, include_zero: bool
) -> DataFrame:
    return risk.with_bands(DataFolder(spark, data_dir).panel(), include_zero)


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk status transitions between students' consecutive recorded terms."""
    transitions_df = DataFolder(spark, data_dir).roster.along_histories(
        lambda subset, skew: risk.status_transitions(
            risk.with_bands(subset.panel()), skew
        )
    )
    return risk.count_transitions(transitions_df)


def recovery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether outcomes worsen after a failure, a post-failure load increase or an overload."""
    return risk.recovery_outcomes(DataFolder(spark, data_dir).history_features())
