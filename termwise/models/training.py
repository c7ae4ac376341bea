"""Training pipeline: optional hyperparameter tuning, fitting, forecasting and reporting."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from termwise.columns import CREDITS, ROW_KEY, TEST, TRAIN, VALID
from termwise.concurrency import run_together
from termwise.functions.accuracy import accuracy_metrics
from termwise.models.boosting import training_data
from termwise.models.forecaster import Forecaster
from termwise.models.inputs import ModelMatrix
from termwise.models.settings import FULL, MEMBER_A, Budget, Member
from termwise.models.shapley import compute_contributions
from termwise.models.surrogate import fit_local_surrogates
from termwise.models.tuning import SearchResult, search
from termwise.operators.evaluation import forecast_profile, with_errors
from termwise.operators.residuals import select_error_examples
from termwise.operators.shapes import materialize_summary, union_tables
from termwise.operators.splits import in_set
from termwise.sources.reports import OutputFolder, to_registrar_format
from termwise.sources.run_log import RUN_LOG, RunLog
from termwise.workspace import exists, materialize

MODEL_FOLDER = "model"


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a training run.

    Attributes:
        members: A single model, or several to combine in a weighted ensemble.
        tune: Tune each member's hyperparameters first, then refit with the best ones.
        save_model: Save the forecaster with its feature lists and category codes.
        budget: Limits on the number of trees and tuning trials.
    """

    members: Sequence[Member] = (MEMBER_A,)
    tune: bool = False
    save_model: bool = True
    budget: Budget = FULL

    @property
    def name(self) -> str:
        """The name used for the run's output folder and run log entry."""
        model_name = (
            f"member_{self.members[0].name}" if len(self.members) == 1 else "ensemble"
        )
        return f"{model_name}_tuned" if self.tune else model_name


@dataclass(frozen=True)
class TrainingRun:
    """A fitted forecaster with its feature matrix, tuning results and final hyperparameters."""

    options: RunOptions
    matrix: ModelMatrix
    searches: Mapping[str, SearchResult]
    members: Sequence[Member]
    forecaster: Forecaster

    def forecast(self, *set_types: str) -> DataFrame:
        """Score the given dataset splits and materialize only keys, credits and forecasts."""
        df = self.matrix.subset(*set_types)
        scored_df = self.forecaster.forecast(df)
        pred_cols = scored_df.drop(*df.columns).columns
        return materialize(
            scored_df.select("set_type", *ROW_KEY, "student_id", *CREDITS, *pred_cols)
        )

    def contributions(self, member_name: str) -> DataFrame:
        """Compute one member's per-feature Shapley values for every VALID row."""
        model = self.forecaster.models[member_name]
        return compute_contributions(
            self.matrix.subset(VALID), model, self.matrix.inputs, ROW_KEY
        )

    def surrogates(self, member_name: str) -> DataFrame:
        """Fit local linear surrogates for one member's best, middle and worst VALID forecasts."""
        matrix = self.matrix
        model = self.forecaster.models[member_name]
        scored_df = self.forecaster.only(member_name).forecast(matrix.subset(VALID))
        cases_df = select_error_examples(
            with_errors(scored_df, col("pred_completed")), ROW_KEY
        )
        key_cols = ("case_name", *ROW_KEY, "student_id", *CREDITS, "pred_completed")
        return fit_local_surrogates(
            cases_df, key_cols, model, matrix.inputs, matrix.subset(TRAIN)
        )

    def trial_history(self) -> DataFrame:
        """Return all tuning trials, with the member name in the ``model`` column."""
        spark = self.matrix.featured.sparkSession
        history_dfs = [
            result.history(spark).select(lit(name).alias("model"), "*")
            for name, result in self.searches.items()
        ]
        return union_tables(history_dfs).orderBy("model", "trial")

    def publish(self, forecasts_df: DataFrame, output: OutputFolder) -> None:
        """Write the reports and model to the run's subfolder, and record it in the run log."""
        spark = forecasts_df.sparkSession
        folder = output.subfolder(self.options.name)
        errors_df = with_errors(
            forecasts_df.filter(in_set(VALID)), col("pred_completed")
        )
        metrics_df = materialize_summary(
            errors_df.agg(
                *accuracy_metrics("rmse", "mae", "within_1_pct", "r2", "mape")
            )
        )
        run_log = RunLog(spark, output.path(RUN_LOG))
        reports = {"metrics": metrics_df, **self._reports(forecasts_df, folder)}
        steps = [partial(folder.write_reports, reports)]
        if self.options.save_model:
            steps.append(partial(self.forecaster.save, folder.path(MODEL_FOLDER)))
        run_together(spark, steps)
        now = datetime.now()
        experiment_name = f"{self.options.name}_{now:%Y%m%d_%H%M%S}"
        run_log.record(
            experiment_name, now, metrics_df.first().asDict(), self._parameters(folder)
        )

    def _reports(
        self, forecasts_df: DataFrame, folder: OutputFolder
    ) -> dict[str, DataFrame]:
        reports = {"importances": self.forecaster.importances()}
        if self.searches:
            reports["trials"] = self.trial_history()
            reports["best_parameters"] = reports["trials"].filter("is_best")
        test_df = forecasts_df.filter(in_set(TEST))
        # Overwrite existing forecasts even if this run has none, so stale output is not left.
        if (
            exists(forecasts_df.sparkSession, folder.path("forecasts"))
            or not test_df.isEmpty()
        ):
            reports["forecasts"] = to_registrar_format(test_df)
            reports["forecast_profile"] = forecast_profile(test_df)
        return reports

    def _parameters(self, folder: OutputFolder) -> dict[str, object]:
        inputs, options = self.matrix.inputs, self.options
        parameters: dict[str, object] = {
            "members": ",".join(member.name for member in self.members),
            "tune": options.tune,
            "n_trials": options.budget.n_trials if options.tune else None,
            "search_seconds": options.budget.search_seconds if options.tune else None,
            "n_inputs": len(inputs.names),
            "n_categories": len(inputs.categories),
            "output_dir": folder.path(),
        }
        for member, weight in zip(self.members, self.forecaster.weights):
            settings = {"weight": weight, **asdict(member.settings)}
            parameters |= {
                f"{member.name}_{name}": value for name, value in settings.items()
            }
        return parameters


def train(matrix: ModelMatrix, options: RunOptions = RunOptions()) -> TrainingRun:
    """Fit the members on TRAIN rows, using VALID rows for tuning and early stopping."""
    members, budget = options.members, options.budget
    settings = {member.name: budget.apply(member.settings) for member in members}
    searches: dict[str, SearchResult] = {}
    with training_data(matrix) as data:
        if options.tune:
            steps = [partial(search, data, member, budget) for member in members]
            searches = dict(
                zip(settings, run_together(matrix.featured.sparkSession, steps))
            )
            settings = {name: result.best.settings for name, result in searches.items()}
        ensemble = [
            replace(member, settings=settings[member.name]) for member in members
        ]
        return TrainingRun(
            options, matrix, searches, ensemble, Forecaster.fit(data, ensemble)
        )
