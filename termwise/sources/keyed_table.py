"""A Parquet table that supports upserts, for storage without a transactional table format."""

import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from termwise.operators.joins import Prefilter, whole, anti_join
from termwise.workspace import is_write_complete, list_names

MAX_PENDING_CHANGES = 16
# Compaction rewrites the base snapshot once changes reach this fraction of its row count.
REWRITE_THRESHOLD = 0.25

_FALSE_POSITIVE_RATE = 1e-5
_FULL = "full"
_CHANGES = "changes"
_COMPACTED = "folded"
_REVISION_NAME = re.compile(rf"\d{{10}}-(?:{_FULL}|{_CHANGES}|{_COMPACTED})")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base snapshot plus change sets.

    Each write adds a numbered revision directory and never modifies existing files, so an upsert's
    cost scales with its input and an interrupted write leaves the table unchanged. Assumes a
    single writer at a time.

    Files include Bloom filters on the ``looked_up_by`` columns, so a read that filters on a few
    values can skip row groups that do not contain them.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    looked_up_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether at least one write has completed."""
        return bool(self._live_paths())

    def read(self, prefilter: Prefilter = whole) -> DataFrame:
        """Return the latest row for each key.

        ``prefilter`` is applied before merging. It must keep or drop all versions of a key.
        """
        paths = self._live_paths()
        if not paths:
            raise FileNotFoundError(f"No table has been written to {self.folder}")
        base = prefilter(self.spark.read.parquet(paths[0]))
        if len(paths) == 1:
            return base
        changes = prefilter(self._changes(base, paths[1:]))
        latest_changes = (
            self._newest(changes) if len(paths) > 2 else changes.drop("_revision")
        )
        return anti_join(base, changes.select(*self.keys)).unionByName(latest_changes)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, _FULL)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. Keys must be unique within ``df``.

        Change sets are compacted into one directory once they reach ``MAX_PENDING_CHANGES``. The
        base snapshot is only rewritten if changes reach ``REWRITE_THRESHOLD``, amortizing the cost.
        """
        self._write(df, _CHANGES if self.exists() else _FULL)
        base_path, *change_paths = self._live_paths()
        if len(change_paths) < MAX_PENDING_CHANGES:
            return
        base = self.spark.read.parquet(base_path)
        changes = self._changes(base, change_paths)
        if changes.count() >= REWRITE_THRESHOLD * base.count():
            self.replace(self.read())
        else:
            self._write(self._newest(changes), _COMPACTED)

    def superseded_paths(self) -> list[str]:
        """Return the obsolete revision directories that a retention policy may delete."""
        live = self._live_paths()
        return [
            path
            for path in self._paths()
            if live and path < live[-1] and path not in live
        ]

    def _changes(self, base: DataFrame, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(base.schema).parquet(*paths)
        return df.withColumn("_revision", col("_metadata.file_path"))

    def _newest(self, changes: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(desc("_revision"))
        ranked_df = changes.withColumn("_age", row_number().over(window))
        return ranked_df.filter(col("_age") == 1).drop("_age", "_revision")

    def _write(self, df: DataFrame, kind: str) -> None:
        revisions = [
            int(posixpath.basename(path).split("-")[0]) for path in self._paths()
        ]
        name = f"{max(revisions, default=0) + 1:010d}-{kind}"
        writer = df.write.option("parquet.bloom.filter.adaptive.enabled", True)
        for column in self.looked_up_by:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
            writer = writer.option(
                f"parquet.bloom.filter.fpp#{column}", _FALSE_POSITIVE_RATE
            )
        writer.parquet(posixpath.join(self.folder, name))

    def _paths(self) -> list[str]:
        names = filter(_REVISION_NAME.fullmatch, list_names(self.spark, self.folder))
        return [posixpath.join(self.folder, name) for name in names]

    def _live_paths(self) -> list[str]:
        """Return paths of the latest complete snapshot and its active change sets, oldest first."""
        live: list[str] = []
        for path in reversed(self._paths()):
            is_superseded = (
                live and live[0].endswith(_COMPACTED) and not path.endswith(_FULL)
            )
            if not is_superseded and is_write_complete(self.spark, path):
                live.insert(0, path)
                if path.endswith(_FULL):
                    return live
        return []
