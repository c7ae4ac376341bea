"""Shared loading steps that turn a data folder into cleaned rows and model inputs."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from termwise.columns import (
    CATEGORIES,
    CATEGORY_KEY,
    CREDITS,
    GRADES,
    HISTORY_ORDER,
    LABEL,
    TEST,
    TRAIN,
    get_existing_columns,
)
from termwise.functions.credits import completion_rate
from termwise.models.imported import ImportedModel
from termwise.models.inputs import ModelMatrix, build_matrix
from termwise.operators.category_keys import CategoryKeys
from termwise.operators.cleaning import clean_registrations
from termwise.operators.encoding import fit_category_codes
from termwise.operators.features import add_history_features, derived_features
from termwise.operators.roster import Roster
from termwise.operators.shapes import create_local_table
from termwise.operators.splits import Calendar, in_set
from termwise.sources.tables import (
    ADMISSIONS,
    PAST_FORECASTS,
    RECORDS,
    REGISTRATIONS,
    SAVED_MODELS,
    SAVED_TREES,
)
from termwise.workspace import materialize


@dataclass(frozen=True)
class DataFolder:
    """Loader for the raw tables in a folder and the tables derived from them.

    Attributes:
        spark: The Spark session.
        path: Path to the data folder.
        calendar: The training, validation and forecast terms.
        with_scoring: Whether to read the registrations, for jobs that score the upcoming term.
    """

    spark: SparkSession
    path: str
    calendar: Calendar = Calendar()
    with_scoring: bool = False

    @cached_property
    def records(self) -> DataFrame:
        """The raw term records."""
        return RECORDS.read(self.spark, self.path)

    @cached_property
    def admissions(self) -> DataFrame:
        """The raw admissions."""
        return ADMISSIONS.read(self.spark, self.path)

    @cached_property
    def registrations(self) -> DataFrame:
        """The raw registrations; empty if ``with_scoring`` is false or the table is missing."""
        if self.with_scoring and REGISTRATIONS.is_in(self.spark, self.path):
            return REGISTRATIONS.read(self.spark, self.path)
        return create_local_table(self.spark, [], REGISTRATIONS.schema)

    @cached_property
    def past_forecasts(self) -> DataFrame:
        """The completion rates predicted by earlier models."""
        return PAST_FORECASTS.read(self.spark, self.path)

    def newest_model(self) -> ImportedModel:
        """Load the saved model with the highest ID."""
        tables = (
            table.read(self.spark, self.path) for table in (SAVED_MODELS, SAVED_TREES)
        )
        return ImportedModel.newest(*tables)

    @property
    def roster(self) -> Roster:
        """The raw records, admissions and registrations for all students."""
        return Roster(self.records, self.admissions, self.registrations, self.calendar)

    def panel(self) -> DataFrame:
        """Return the cleaned records for all terms."""
        return self.roster.panel()

    def scoring_rows(self) -> DataFrame:
        """Return the cleaned registrations, assigned to the upcoming term."""
        return clean_registrations(
            self.registrations, self.admissions, self.calendar.coming_term
        )

    def history_features(self) -> DataFrame:
        """Return only the panel's keys, grades, credits and history features."""
        required_cols = ("student_id", *HISTORY_ORDER, *GRADES, *CREDITS)
        return self.roster.along_histories(
            lambda subset, skew: add_history_features(
                subset.panel().select(*required_cols), long=skew
            )
        )

    def stored_features(self) -> DataFrame:
        """Return all splits with their features, materialized to avoid recomputation."""
        return _materialize_features(self.roster.featured_sets())

    def matrix(self, with_grades: bool = False) -> ModelMatrix:
        """Build the model matrix, packing the categories into a single numeric key if they fit.

        No model uses current-term grades, so the feature table includes them only if
        ``with_grades`` is set.
        """
        unused_cols = () if with_grades else GRADES
        label = when(
            ~in_set(TEST), completion_rate(col("completed"), col("registered"))
        )

        def materialize_and_label(df: DataFrame) -> DataFrame:
            return _materialize_features(df.drop(*unused_cols, LABEL)).withColumn(
                LABEL, label
            )

        keys = CategoryKeys.find(
            self.admissions, get_existing_columns(self.admissions, CATEGORIES)
        )
        if keys is None:
            return build_matrix(materialize_and_label(self.roster.featured_sets()))
        packed_df = materialize_and_label(self.roster.featured_sets(keys.fold))
        decode_exprs = keys.texts()
        train_keys_df = packed_df.filter(in_set(TRAIN)).select(CATEGORY_KEY).distinct()
        codes = fit_category_codes(
            train_keys_df.withColumns(decode_exprs), list(decode_exprs)
        )
        matrix = build_matrix(
            packed_df.withColumns(decode_exprs).drop(CATEGORY_KEY), codes
        )
        return replace(
            matrix, encoded=packed_df.withColumns(keys.codes(matrix.inputs.codes))
        )


def _materialize_features(df: DataFrame) -> DataFrame:
    df = df.drop("term")
    derived_exprs = derived_features()
    return (
        materialize(df.drop(*derived_exprs))
        .withColumns(derived_exprs)
        .select(df.columns)
    )
