"""File stream sources and checkpointed sinks for restartable streaming queries."""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termwise.sources.tables import RawTable
from termwise.workspace import is_write_complete, list_names


@dataclass(frozen=True)
class Inbox:
    """A streaming source that monitors a directory for new Parquet files.

    Attributes:
        folder: The input directory.
        files_per_batch: The maximum number of files per micro-batch, or None for no limit.
        every: The trigger interval, such as ``'5 minutes'``. If None, the job processes all
            available files and stops.
    """

    folder: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, table: RawTable) -> DataFrame:
        """Return a streaming DataFrame of incoming rows with the table's declared schema."""
        reader = spark.readStream.schema(table.schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


@dataclass(frozen=True)
class StreamTarget:
    """A sink that stores a stream's output table and checkpoint in one directory.

    A stream restarted with the same directory resumes from its checkpoint.

    Attributes:
        folder: A directory on shared storage used only by this stream.
        every: The trigger interval. If None, the stream processes all available data and stops.
    """

    folder: str
    every: str | None = None

    @property
    def table(self) -> str:
        """The path of the stream's output table."""
        return posixpath.join(self.folder, "table")

    def append(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch and append the result to the table exactly once.

        Each batch has its own directory. A replayed batch is skipped if it was fully written.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch_dir = posixpath.join(self.table, f"{batch_id:010d}")
            if not is_write_complete(batch.sparkSession, batch_dir):
                transform(batch).write.parquet(batch_dir, mode="overwrite")

        return self.for_each_batch(df, write_batch)

    def appended(self, spark: SparkSession) -> DataFrame:
        """Read all batches fully written by :meth:`append`."""
        batch_dirs = [
            posixpath.join(self.table, name) for name in list_names(spark, self.table)
        ]
        if batch_dirs and not is_write_complete(spark, batch_dirs[-1]):
            batch_dirs.pop()
        if not batch_dirs:
            raise FileNotFoundError(f"No batch has been written to {self.table}")
        return spark.read.parquet(*batch_dirs)

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass new or updated rows to ``handler``. A restart may replay the last batch."""
        return self._start(df.writeStream.outputMode("update").foreachBatch(handler))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_dir = posixpath.join(self.folder, "checkpoint")
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def a_state_store_per_core(spark: SparkSession) -> Iterator[None]:
    """Cap shuffle partitions at the number of cores for streams started in this context.

    A stateful stream keeps one state store per shuffle partition configured at startup and commits
    all of them in every micro-batch. A partition count tuned for batch jobs is far too high.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = int(spark.conf.get(conf_key))
    spark.conf.set(
        conf_key, min(original_partitions, spark.sparkContext.defaultParallelism)
    )
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_partitions)
