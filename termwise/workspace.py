"""Utilities for shared storage paths and intermediate tables accessible to all executors."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext for MLlib if unset.

    The directory must be configured except in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="termwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return posixpath.join(
        shared_folder(spark), "termwise", f"{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def new_scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path that is deleted when the application exits."""
    folder = new_temp_path(spark, "scratch")
    try:
        yield folder
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store it in a scratch Parquet table that survives executor loss."""
    spark = rows.sparkSession
    with new_scratch_folder(spark) as folder:
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    folder = new_temp_path(spark, "working")

    def materialize_temp(rows: DataFrame) -> DataFrame:
        table_path = posixpath.join(folder, uuid.uuid4().hex)
        rows.write.parquet(table_path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(table_path)

    try:
        yield materialize_temp
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Combine ``temporary_tables`` with eager shuffle cleanup for multi-step jobs.

    Within the context, shuffle files are deleted as soon as their query finishes, so peak local
    disk usage is that of the largest step rather than the sum of all steps.
    """
    with temporary_tables(spark) as materialize_temp, changed_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield materialize_temp


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override built-in Spark settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists. Supports any Hadoop-compatible file system."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_write_complete(spark: SparkSession, table: str) -> bool:
    """Return whether the table directory contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, posixpath.join(table, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_file_head(spark: SparkSession, file: str, limit: int) -> bytes:
    """Read up to ``limit`` bytes from the start of a file, decompressing based on its extension."""
    fs, path = _resolve_hadoop_path(spark, file)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    stream = fs.open(path)
    codec = codec_factory.getCodec(path)
    with closing(codec.createInputStream(stream) if codec else stream) as input_stream:
        return bytes(input_stream.readNBytes(limit))


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
