"""Write CSV reports for users and downstream systems."""

import logging
import posixpath
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termwise.concurrency import run_together
from termwise.workspace import new_temp_path

logger = logging.getLogger(__name__)

# Maps forecast columns to the headers the registrar expects.
FORECAST_HEADERS = {"student_id": "MA_SO_SV", "pred_completed": "PRED_TC_HOANTHANH"}


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of UTF-8 CSV files with headers.

    Strings are preserved exactly. Sort order is preserved when part files are read in name order.
    """
    rows.write.csv(
        path,
        mode=mode,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def to_registrar_format(forecasts: DataFrame) -> DataFrame:
    """Select student IDs and forecast credits, renamed to the registrar's headers."""
    return forecasts.select(*FORECAST_HEADERS).withColumnsRenamed(FORECAST_HEADERS)


class OutputFolder:
    """A job's output directory. Defaults to a new temporary path on shared storage."""

    def __init__(self, spark: SparkSession, directory: str | None = None) -> None:
        self._spark = spark
        self._root = directory or new_temp_path(spark, "output")

    def path(self, *parts: str) -> str:
        """Return the directory's path, joined with any given path components."""
        return posixpath.join(self._root, *parts)

    def subfolder(self, name: str) -> "OutputFolder":
        """Return an ``OutputFolder`` for a subdirectory."""
        return OutputFolder(self._spark, self.path(name))

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Write each DataFrame as a named CSV report, overwriting any report of the same name."""
        tasks = [
            partial(write_csv, df, self.path(name), "overwrite")
            for name, df in reports.items()
        ]
        run_together(self._spark, tasks)
        logger.info("Wrote %s to %s", ", ".join(reports), self._root)
