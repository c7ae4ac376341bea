"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Request = TypeVar("Request")
Result = TypeVar("Result")

MAX_CONCURRENCY = 8


def run_together(
    spark: SparkSession,
    steps: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENCY,
) -> list[Result]:
    """Run steps in threads that inherit the caller's job group, and return the results in order.

    Tree training and report writing consist of many short stages, which leave most of the
    cluster idle when run sequentially.
    """
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(lambda step: step(), steps))


class RequestBatcher:
    """Batches requests from threads that repeatedly scan the same data into a single job."""

    def __init__(self) -> None:
        self._changed = Condition()
        self._n_members = 0
        self._waiting: dict[Future, object] = {}

    @contextmanager
    def joined(self) -> Iterator[None]:
        """Register this thread for the block's duration, so every batch waits for its request."""
        with self._changed:
            self._n_members += 1
        try:
            yield
        finally:
            with self._changed:
                self._n_members -= 1
                self._changed.notify_all()

    def ask(
        self, request: Request, job: Callable[[list[Request]], Sequence[Result]]
    ) -> Result:
        """Submit a request and block until its result is ready.

        Once every registered thread has submitted, one of them runs ``job`` on the whole batch.
        """
        response = Future()
        with self._changed:
            self._waiting[response] = request
            self._changed.wait_for(
                lambda: response.done() or len(self._waiting) >= self._n_members
            )
            if not response.done():
                pending, self._waiting = self._waiting, {}
                try:
                    results = job(list(pending.values()))
                except BaseException as error:
                    for future in pending:
                        future.set_exception(error)
                else:
                    for future, result in zip(pending, results):
                        future.set_result(result)
                self._changed.notify_all()
        return response.result()
