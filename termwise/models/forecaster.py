"""A trained forecaster: its tree models, ensemble weights, feature lists and category codes."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, least

from termwise.concurrency import run_together
from termwise.functions.credits import (
    clamp_output,
    clamp_rate,
    normalize_weights,
    weighted_rate,
)
from termwise.functions.numbers import round_half_even
from termwise.models.boosting import TrainingData, fit_trees
from termwise.models.inputs import VECTOR, ModelInputs
from termwise.models.settings import Member
from termwise.models.trees import gain_importances, read_trees
from termwise.operators.encoding import CODES_SCHEMA
from termwise.operators.evaluation import rate_name
from termwise.operators.shapes import create_local_table
from termwise.workspace import exists, is_write_complete

TOP_INPUTS = 20

_MANIFEST_SCHEMA = (
    "members array<string>, weights array<double>, "
    "numeric_inputs array<string>, categories array<string>"
)


@dataclass(frozen=True)
class Forecaster:
    """A single model or weighted ensemble that forecasts completed credits."""

    models: Mapping[str, GBTRegressionModel]
    weights: Sequence[float]
    inputs: ModelInputs

    @classmethod
    def fit(cls, data: TrainingData, members: Sequence[Member]) -> "Forecaster":
        """Fit the ensemble members concurrently on the same cached training data."""
        names = [member.name for member in members]
        if len(set(names)) < len(names):
            raise ValueError(f"Members need different names, got {names}")
        weights = normalize_weights([member.weight for member in members])
        fit_tasks = [partial(fit_trees, data, member.settings) for member in members]
        models = run_together(data.train.sparkSession, fit_tasks)
        return cls(dict(zip(names, models)), weights, data.inputs)

    def only(self, name: str) -> "Forecaster":
        """Return a forecaster containing only the named ensemble member."""
        return Forecaster({name: self.models[name]}, [1.0], self.inputs)

    def outputs(self, encoded: DataFrame) -> DataFrame:
        """Add each member's unclamped prediction as ``rate_<member>``. Supports streaming input."""
        scored_df = self.inputs.assemble(encoded)
        for name, model in self.models.items():
            scored_df = model.transform(scored_df).withColumnRenamed(
                "prediction", rate_name(name)
            )
        return scored_df.drop(VECTOR)

    def forecast(self, encoded: DataFrame) -> DataFrame:
        """Add ``pred_rate``, in [0, 1], and ``pred_completed``, capped at the registered credits.

        For an ensemble, the output also includes the clamped member rates used in the blend.
        """
        registered = col("registered")
        rate_cols = [rate_name(name) for name in self.models]
        rate = clamp_rate(
            weighted_rate([col(name) for name in rate_cols], self.weights)
        )
        scored_df = self.outputs(encoded)
        if len(rate_cols) == 1:
            scored_df = scored_df.withColumn("pred_rate", rate).drop(*rate_cols)
        else:
            clamped_rates = {
                name: clamp_output(col(name), registered) for name in rate_cols
            }
            scored_df = scored_df.withColumns(clamped_rates).withColumn(
                "pred_rate", rate
            )
        credits = least(col("pred_rate") * registered, registered)
        return scored_df.withColumn("pred_completed", credits)

    def importances(self, top_n: int | None = None) -> DataFrame:
        """Rank each member's features by gain importance (share of the total error reduction)."""
        spark = self.inputs.codes.sparkSession
        features = self.inputs.names
        read_tasks = [
            partial(read_trees, spark, model) for model in self.models.values()
        ]
        rows = []
        for name, trees in zip(self.models, run_together(spark, read_tasks)):
            feature_importances = zip(features, gain_importances(trees, len(features)))
            ranked = sorted(feature_importances, key=lambda pair: (-pair[1], pair[0]))
            rows += [
                (name, *pair, rank) for rank, pair in enumerate(ranked[:top_n], start=1)
            ]
        schema = "model string, feature string, importance double, feature_rank int"
        pct = round_half_even(col("importance") * 100, 2).alias("importance_pct")
        importances_df = create_local_table(spark, rows, schema).orderBy(
            "model", "feature_rank"
        )
        return importances_df.select(
            "model", "feature", "importance", pct, "feature_rank"
        )

    def save(self, folder: str) -> None:
        """Save all artifacts needed for scoring, overwriting any forecaster in ``folder``.

        The old manifest is truncated first and the new one is written last, so an interrupted save
        leaves no loadable model rather than a mix of old and new artifacts.
        """
        inputs = self.inputs
        spark = self.inputs.codes.sparkSession
        fields = (self.models, self.weights, inputs.numeric, inputs.categories)
        manifest_df = create_local_table(
            spark, [[list(items) for items in fields]], _MANIFEST_SCHEMA
        )
        manifest_path = posixpath.join(folder, "manifest")
        if exists(spark, manifest_path):
            manifest_df.limit(0).write.json(manifest_path, mode="overwrite")
        write_tasks = [
            partial(
                model.write().overwrite().save, posixpath.join(folder, "members", name)
            )
            for name, model in self.models.items()
        ]
        codes_path = posixpath.join(folder, "codes")
        run_together(
            spark,
            [
                *write_tasks,
                partial(inputs.codes.write.parquet, codes_path, "overwrite"),
            ],
        )
        manifest_df.write.json(manifest_path, mode="overwrite")

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a fully saved forecaster."""
        return _read_manifest(spark, folder) is not None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forecaster":
        """Load a forecaster using only the artifacts saved in ``folder``."""
        manifest = _read_manifest(spark, folder)
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no completely saved model")
        codes_df = spark.read.schema(CODES_SCHEMA).parquet(
            posixpath.join(folder, "codes")
        )
        models = {
            name: GBTRegressionModel.load(posixpath.join(folder, "members", name))
            for name in manifest.members
        }
        inputs = ModelInputs(manifest.numeric_inputs, manifest.categories, codes_df)
        return cls(models, manifest.weights, inputs)


def _read_manifest(spark: SparkSession, folder: str) -> Row | None:
    path = posixpath.join(folder, "manifest")
    return (
        spark.read.json(path, _MANIFEST_SCHEMA).first()
        if is_write_complete(spark, path)
        else None
    )
