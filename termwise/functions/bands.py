"""Binning and labels for grades, completion percentages and categories."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

MISSING_CATEGORY = "nan"


@dataclass(frozen=True)
class Bands:
    """Contiguous labelled bins that exclude their lower edge and include their upper edge."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("Bands need rising edges, one more than they have labels")

    def label(self, value: Column, include_lowest: bool = False) -> Column:
        """Return the label of the band containing ``value``, or null if it is out of range.

        A value on the lowest edge has no band unless ``include_lowest`` is set.
        """
        lowest, *upper_edges = self.edges
        band = when(value < lowest if include_lowest else value <= lowest, None)
        for edge, label in zip(upper_edges, self.labels):
            band = band.when(value <= edge, label)
        return band


# The university's scales: GPA out of 4, and percentage of registered credits completed.
GPA_BANDS = Bands(
    (0, 2, 2.5, 3, 3.5, 4), ("weak", "average", "fair", "good", "excellent")
)
GPA_GROUPS = Bands((0, 2, 2.5, 3, 4), ("0-2", "2-2.5", "2.5-3", "3-4"))
RISK_BANDS = Bands((0, 50, 75, 90, 100), ("high", "medium", "low", "stable"))
RISK_STATUSES = ("high", "medium", "stable")
HIGH_RISK_BELOW = 50
MEDIUM_RISK_BELOW = 75


def risk_status(completion_pct: Column) -> Column:
    """Return the advisers' three-level risk status. It is never null; exactly 50% is 'medium'."""
    return (
        when(completion_pct < HIGH_RISK_BELOW, "high")
        .when(completion_pct < MEDIUM_RISK_BELOW, "medium")
        .otherwise("stable")
    )


def category_text(value: Column) -> Column:
    """Cast a categorical value to string, replacing null with ``MISSING_CATEGORY``."""
    return coalesce(value.cast("string"), lit(MISSING_CATEGORY))
