"""Tests that the early warning job computes the latest statuses concurrently with training."""

from threading import Barrier

from termwise.models.settings import Budget
from termwise.models.training import RunOptions, train
from termwise.plans import forecasting
from termwise.workspace import materialize
from tests.support import write_tables


def test_latest_statuses_are_computed_concurrently_with_training(
    spark, tmp_path, monkeypatch
):
    completed = {"a": "10", "b": "6", "c": "1"}
    data_dir = write_tables(
        tmp_path,
        academic_records=[
            (n, student, "20221", "3", "3", "10", completed[student])
            for n, student in enumerate(completed)
        ],
        admissions=[],
        registrations=[(n, student, "20241", "10") for n, student in enumerate("abcd")],
    )
    barrier = Barrier(2, timeout=120)

    def train_after_barrier(matrix, options):
        barrier.wait()
        return train(matrix, options)

    def materialize_after_barrier(df):
        if "risk_status" in df.columns:
            barrier.wait()
        return materialize(df)

    monkeypatch.setattr(forecasting, "train", train_after_barrier)
    monkeypatch.setattr(forecasting, "materialize", materialize_after_barrier)
    options = RunOptions(budget=Budget(n_trees=1))
    warnings_df = forecasting.early_warning_list(spark, data_dir, options=options)

    statuses = dict(warnings_df.select("student_id", "last_status").collect())
    assert statuses == {"a": "stable", "b": "medium", "c": "high", "d": None}
