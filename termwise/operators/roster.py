"""Raw tables for a set of students, with skew-aware joins and feature derivation."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from termwise.operators.cleaning import clean_records, clean_registrations
from termwise.operators.features import (
    add_features,
    find_skewed_students,
    stacked_order,
)
from termwise.operators.joins import broadcast_if_small, whole
from termwise.operators.sequences import LongGroups
from termwise.operators.splits import Calendar, split_by_term, union_sets
from termwise.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Roster:
    """Raw term records, admissions and registrations, and the tables derived from them."""

    records: DataFrame
    admissions: DataFrame
    registrations: DataFrame
    calendar: Calendar = Calendar()

    def panel(self) -> DataFrame:
        """Return the cleaned records for all terms."""
        return clean_records(self.records, self.admissions)

    def scoring_rows(self) -> DataFrame:
        """Return the cleaned registrations, assigned to the forecast term."""
        return clean_registrations(
            self.registrations, self.admissions, self.calendar.coming_term
        )

    def sets(self) -> DataFrame:
        """Return the union of the TRAIN and VALID records and the TEST rows."""
        return union_sets(
            split_by_term(self.panel(), self.calendar), self.scoring_rows()
        )

    def feature_table(self) -> DataFrame:
        """Return the panel with all features added."""
        return self.along_histories(
            lambda subset, skewed_groups: add_features(
                subset.panel(), long=skewed_groups
            )
        )

    def featured_sets(self, project_admissions: Transform = whole) -> DataFrame:
        """Return the rows of :meth:`sets` with features computed across all sets.

        ``project_admissions`` transforms the admission columns before they are joined to each term.
        """

        def build_features(subset: Roster, skewed_groups: LongGroups) -> DataFrame:
            # Splitting skewed histories reads them twice, and selecting them requires a full scan.
            sets_df = (
                materialize(subset.sets()) if skewed_groups.exist else subset.sets()
            )
            return add_features(sets_df, stacked_order(), skewed_groups)

        return self.along_histories(build_features, project_admissions)

    def along_histories(
        self,
        transform: Callable[["Roster", LongGroups], DataFrame],
        project_admissions: Transform = whole,
    ) -> DataFrame:
        """Apply a per-student transform to non-skewed and skewed histories separately.

        Non-skewed histories are shuffled by student anyway, so the admissions join reuses that
        shuffle. Skewed histories must avoid it, so their admissions are broadcast if small enough.
        ``transform`` receives each subset, after ``project_admissions``, and the groups to split.
        """
        skewed_groups = find_skewed_students(
            self.records, self.admissions, self.registrations
        )
        non_skewed = self._only(~skewed_groups.rows) if skewed_groups.exist else self
        non_skewed = non_skewed._each(
            lambda df: skewed_groups.deal_others(df, ["student_id"])
        )
        non_skewed = replace(
            non_skewed,
            admissions=project_admissions(non_skewed.admissions).hint("merge"),
        )
        non_skewed_result = transform(non_skewed, LongGroups(lit(False), n_runs=0))
        if not skewed_groups.exist:
            return non_skewed_result
        skewed = self._only(skewed_groups.rows)
        # Without this shuffle, whole-stage codegen would fuse filtering and cleaning into one
        # method that is too large to JIT-compile and would be interpreted for every record.
        records = skewed.records.repartition(skewed_groups.n_runs)
        admissions = broadcast_if_small(project_admissions(skewed.admissions))
        skewed = replace(skewed, records=records, admissions=admissions)
        return non_skewed_result.unionByName(
            transform(skewed, LongGroups(lit(True), skewed_groups.n_runs))
        )

    def _only(self, condition: Column) -> "Roster":
        return self._each(lambda df: df.filter(condition))

    def _each(self, transform: Transform) -> "Roster":
        tables = (self.records, self.admissions, self.registrations)
        return Roster(*map(transform, tables), self.calendar)
