"""Schemas and Parquet readers for the raw tables."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from termwise.columns import OPTIONAL_CATEGORIES, require_columns
from termwise.functions.numbers import parse_number
from termwise.workspace import exists


@dataclass(frozen=True)
class RawTable:
    """The name and declared schema of an input table."""

    name: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        """The name of the ID column, which records a row's position in its export."""
        return next(iter(self.types))

    @property
    def required(self) -> list[str]:
        """The names of the required columns."""
        return [name for name in self.types if name not in self.optional]

    @property
    def schema(self) -> str:
        """The full schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``. It may be a file or a directory."""
        return posixpath.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` and conform it to the declared schema."""
        return self.conform(
            spark.read.parquet(self.path(data_dir)), self.path(data_dir)
        )

    def conform(self, df: DataFrame, source: str) -> DataFrame:
        """Reorder and cast columns to the declared schema, omitting missing optional columns."""
        actual_types = dict(df.dtypes)
        require_columns(actual_types, self.required, source)
        return df.select(
            *(
                (
                    name
                    if actual_types[name] == data_type
                    else _cast_column(name, data_type)
                )
                for name, data_type in self.types.items()
                if name in actual_types
            )
        )

    def is_in(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the table exists in ``data_dir``."""
        return exists(spark, self.path(data_dir))


def _cast_column(name: str, data_type: str) -> Column:
    value = col(name).try_cast(data_type)
    if data_type == "int":
        # A spreadsheet writes the year 2021 as '2021.0', which does not cast to an integer.
        value = coalesce(value, parse_number(col(name).cast("string")).cast("int"))
    return value.alias(name)


# Grades, scores and credits arrive as strings, exactly as the registrar exported them.
RECORDS = RawTable(
    "academic_records",
    {
        "record_id": "bigint",
        "student_id": "string",
        "term": "string",
        "gpa": "string",
        "cpa": "string",
        "registered": "string",
        "completed": "string",
    },
)
ADMISSIONS = RawTable(
    "admissions",
    {
        "admission_id": "bigint",
        "student_id": "string",
        "admit_year": "int",
        "admit_method": "string",
        "subject_group": "string",
        "entry_score": "string",
        "cutoff_score": "string",
        "major": "string",
        "priority_area": "string",
        "faculty": "string",
    },
    optional=OPTIONAL_CATEGORIES,
)
REGISTRATIONS = RawTable(
    "registrations",
    {
        "registration_id": "bigint",
        "student_id": "string",
        "term": "string",
        "registered": "string",
    },
)
PAST_FORECASTS = RawTable(
    "past_forecasts",
    {
        "forecast_id": "bigint",
        "student_id": "string",
        "term": "string",
        "rate_a": "double",
        "rate_b": "double",
        "rate_c": "double",
    },
    optional=("rate_b", "rate_c"),
)
EXPERIMENT_RUNS = RawTable(
    "experiment_runs",
    {
        "experiment": "string",
        "logged_at": "timestamp_ntz",
        "metrics": "array<struct<name:string,value:double>>",
        "params": "array<struct<name:string,value:string>>",
    },
)
IMPORTED_RUNS = RawTable("imported_runs", EXPERIMENT_RUNS.types)
SAVED_MODELS = RawTable(
    "saved_models",
    {
        "model_id": "bigint",
        "base_value": "double",
        "inputs": "array<string>",
        "codes": "array<struct<column_name:string,category:string,code:int>>",
    },
)
SAVED_TREES = RawTable(
    "saved_trees",
    {
        "tree_id": "bigint",
        "model_id": "bigint",
        "weight": "double",
        "nodes": (
            "array<struct<node:int,input:int,threshold:double,missing_left:boolean,"
            "left_node:int,right_node:int,value:double>>"
        ),
    },
)
