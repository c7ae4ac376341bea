"""Persisted pipeline stages that let downstream jobs resume without the raw tables."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from termwise.columns import TEST
from termwise.workspace import exists, is_write_complete


@dataclass(frozen=True)
class Stage:
    """A folder with two Parquet tables of the same columns: ``table=training``, ``table=scoring``.

    Each can be read on its own. One job writes both, so their rows are computed once and an
    interrupted run cannot leave a new table beside an old one.
    """

    spark: SparkSession
    folder: str

    def is_saved(self) -> bool:
        """Return whether both tables have been fully written."""
        return is_write_complete(self.spark, self.folder)

    def write(self, df: DataFrame) -> None:
        """Overwrite both tables: TEST rows go to the scoring table, all others to training."""
        partition = when(col("set_type") == TEST, "scoring").otherwise("training")
        writer = df.withColumn("table", partition).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.folder, mode="overwrite", partitionBy="table")
        # Spark creates no directory for an empty partition, but an empty table still needs a schema.
        for name in ("training", "scoring"):
            path = posixpath.join(self.folder, f"table={name}")
            if not exists(self.spark, path):
                df.filter(lit(False)).write.parquet(path)

    def read(self) -> DataFrame:
        """Read both tables as one DataFrame, with rows distinguished by ``set_type``."""
        return self.spark.read.parquet(self.folder).drop("table")
