"""Hyperparameter search for tree models, minimizing validation RMSE in credits."""

import random
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termwise.concurrency import run_together
from termwise.functions.accuracy import accuracy_metrics
from termwise.functions.credits import rate_to_credits
from termwise.models.boosting import TrainingData, fit_trees
from termwise.models.settings import Budget, Member, TreeSettings
from termwise.operators.evaluation import with_errors
from termwise.operators.shapes import create_local_table

MAX_CONCURRENT_TRIALS = 3

_REPORTED_PARAM_TYPES = {
    "n_trees": "int",
    "learning_rate": "double",
    "max_depth": "int",
    "row_share": "double",
    "input_share": "double",
    "min_leaf": "int",
}


@dataclass(frozen=True)
class Trial:
    """A hyperparameter configuration and its validation RMSE in credits."""

    number: int
    settings: TreeSettings
    rmse: float


@dataclass(frozen=True)
class SearchResult:
    """The trials of a completed search, in order."""

    trials: Sequence[Trial]

    @property
    def best(self) -> Trial:
        """The trial with the lowest RMSE; ties go to the earliest trial."""
        return min(self.trials, key=lambda trial: trial.rmse)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial, with the running minimum RMSE and a best-trial flag."""
        running_min = accumulate((trial.rmse for trial in self.trials), min)
        rows = [
            (
                trial.number,
                *(getattr(trial.settings, name) for name in _REPORTED_PARAM_TYPES),
                trial.rmse,
                best_so_far,
                trial is self.best,
            )
            for trial, best_so_far in zip(self.trials, running_min)
        ]
        param_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in _REPORTED_PARAM_TYPES.items()
        )
        metric_ddl = "rmse double, best_so_far double, is_best boolean"
        return create_local_table(spark, rows, f"trial int, {param_ddl}, {metric_ddl}")


def sample_hyperparameters(member: Member, budget: Budget) -> list[TreeSettings]:
    """Draw a seeded Latin hypercube sample, so that even a few trials cover every range.

    Each member has its own seed, since tuning on the same candidates would make members too alike.
    """
    base = budget.apply(member.settings)
    n = budget.n_trials
    rng = random.Random(f"{base.seed} {member.name}")

    def sample_range(low: float, high: float) -> list[float]:
        return [
            low + (high - low) * (k + rng.random()) / n for k in rng.sample(range(n), n)
        ]

    space = member.space
    samples = {
        "learning_rate": sample_range(*budget.search_rates),
        "row_share": sample_range(*space.row_share),
        "input_share": sample_range(*space.input_share),
    }
    for name, (low, high) in {
        "max_depth": space.max_depth,
        "min_leaf": space.min_leaf,
    }.items():
        samples[name] = [int(value) for value in sample_range(low, high + 1)]
    return [
        replace(base, **dict(zip(samples, candidate)))
        for candidate in zip(*samples.values())
    ]


def search(data: TrainingData, member: Member, budget: Budget) -> SearchResult:
    """Fit and evaluate a member's candidate settings concurrently on the same cached data.

    No trial starts after the time budget expires, except the first, which always runs so that
    the search has a result.
    """
    if not data.n_valid or budget.n_trials < 1:
        raise ValueError("A search needs validation rows and at least one trial")
    data = data.for_many_scores()
    deadline = time.monotonic() + budget.search_seconds
    candidates = sample_hyperparameters(member, budget)

    def run_trial(settings: TreeSettings) -> float | None:
        should_run = settings is candidates[0] or time.monotonic() < deadline
        return _validation_rmse(data, settings) if should_run else None

    tasks = [partial(run_trial, settings) for settings in candidates]
    rmses = run_together(data.train.sparkSession, tasks, MAX_CONCURRENT_TRIALS)
    completed = [
        (settings, rmse)
        for settings, rmse in zip(candidates, rmses)
        if rmse is not None
    ]
    return SearchResult(
        [Trial(number, *result) for number, result in enumerate(completed)]
    )


def _validation_rmse(data: TrainingData, settings: TreeSettings) -> float:
    scored_df = fit_trees(data, settings).transform(data.valid)
    errors_df = with_errors(
        scored_df, rate_to_credits(col("prediction"), col("registered"))
    )
    return errors_df.agg(*accuracy_metrics("rmse")).first().rmse
