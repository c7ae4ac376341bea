"""Score each registration independently using a saved model and saved student histories."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termwise.concurrency import run_together
from termwise.models.forecaster import Forecaster
from termwise.models.inputs import ModelMatrix
from termwise.models.training import MODEL_FOLDER, RunOptions, train
from termwise.operators.cleaning import clean_registrations
from termwise.operators.features import add_next_term_features, summarize_histories
from termwise.operators.joins import build_key_prefilter
from termwise.workspace import is_write_complete


@dataclass(frozen=True)
class ScoringArtifacts:
    """A directory of scoring artifacts: a trained model and one history summary row per student."""

    spark: SparkSession
    folder: str

    @property
    def model_dir(self) -> str:
        """The path of the saved model."""
        return posixpath.join(self.folder, MODEL_FOLDER)

    @property
    def histories_dir(self) -> str:
        """The path of the student history table."""
        return posixpath.join(self.folder, "histories")

    def exists(self) -> bool:
        """Return whether both the model and the histories have been fully written."""
        has_model = Forecaster.is_saved(self.spark, self.model_dir)
        return has_model and is_write_complete(self.spark, self.histories_dir)

    def prepare(self, matrix: ModelMatrix, options: RunOptions) -> None:
        """Train on a matrix with grades and no TEST rows, and save the model and histories."""
        tasks = [
            partial(self._save_model, matrix, options),
            partial(self._save_histories, matrix),
        ]
        run_together(self.spark, tasks)

    def scorer(self, admissions: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Load the model once and return a function that scores a batch of raw registrations.

        Features use the student's saved history but no other registrations, so forecasts do not
        depend on how registrations are batched.
        """
        forecaster = Forecaster.load(self.spark, self.model_dir)
        histories = self.spark.read.parquet(self.histories_dir)

        def score_batch(registrations: DataFrame) -> DataFrame:
            prefilter = build_key_prefilter(registrations, "student_id")
            cleaned_df = clean_registrations(registrations, prefilter(admissions))
            features = add_next_term_features(cleaned_df, prefilter(histories))
            return forecaster.forecast(forecaster.inputs.encode(features)).select(
                "registration_id",
                "admission_id",
                "student_id",
                "registered",
                "term_number",
                "expected_credits",
                "pred_rate",
                "pred_completed",
            )

        return score_batch

    def _save_model(self, matrix: ModelMatrix, options: RunOptions) -> None:
        train(matrix, options).forecaster.save(self.model_dir)

    def _save_histories(self, matrix: ModelMatrix) -> None:
        histories = summarize_histories(matrix.featured, position="term_number")
        histories.write.parquet(self.histories_dir, mode="overwrite")
