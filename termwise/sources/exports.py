"""Read and write the registrar's CSV exports, mapping source headers to column names."""

import csv
import posixpath
import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from termwise.columns import require_columns
from termwise.concurrency import run_together
from termwise.operators.joins import broadcast_if_small
from termwise.operators.shapes import alias_columns, create_local_table, union_tables
from termwise.sources.reports import FORECAST_HEADERS, write_csv
from termwise.sources.tables import ADMISSIONS, RECORDS, REGISTRATIONS, RawTable
from termwise.workspace import exists, read_file_head, materialize

EXPORTED_TABLES = (RECORDS, ADMISSIONS, REGISTRATIONS)

# Maps each column name to its header in the registrar's files.
SOURCE_HEADERS = {
    "student_id": "MA_SO_SV",
    "term": "HOC_KY",
    "gpa": "GPA",
    "cpa": "CPA",
    "registered": "TC_DANGKY",
    "completed": "TC_HOANTHANH",
    "admit_year": "NAM_TUYENSINH",
    "admit_method": "PTXT",
    "subject_group": "TOHOP_XT",
    "entry_score": "DIEM_TRUNGTUYEN",
    "cutoff_score": "DIEM_CHUAN",
    "major": "MA_NGANH",
    "priority_area": "KV_UT",
    "faculty": "KHOA_VIEN",
}

# Generated IDs store the delivery number in the high bits and the row number in the low bits.
DELIVERY_BITS, LINE_BITS = 23, 40
HEADER_BYTES = 64 * 1024

_GLOB_METACHARACTERS = re.compile(r"[][{}*?\\]")
_FIRST_LINE = re.compile(r"([^\r\n]+)(\r\n|\r|\n|\Z)")
_FILES_AT_ONCE = 32
_SPLIT, _PLACE = "_split", "_place"


class CsvLayout(NamedTuple):
    """The headers and line separator detected from a file's first line."""

    headers: tuple[str, ...]
    line_end: str


def export_path(directory: str, table: RawTable) -> str:
    """Return the default path of a table's export, which may be a file or a directory."""
    return posixpath.join(directory, f"{table.name}.csv")


def write_export(df: DataFrame, path: str) -> None:
    """Write a raw table in the registrar's format. The path must not already exist."""
    write_csv(df.withColumnsRenamed(SOURCE_HEADERS), path)


def read_export(
    spark: SparkSession,
    path: str,
    table: RawTable,
    multi_line: bool = True,
    delivery: int | None = None,
) -> DataFrame:
    """Load an export into a table's declared schema, matching columns by header.

    Strings are preserved exactly, except that empty strings become null. If the export lacks the
    table's ID column, rows get sequential IDs in file order, from a range specific to the export.

    Args:
        spark: The Spark session.
        path: A CSV file or a directory of CSV files. Column order may differ between files.
        table: The definition of the exported table.
        multi_line: Whether quoted fields may contain line breaks. Multiline files are not
            splittable and are each read by one task, so a large export should either span many
            files or avoid embedded line breaks.
        delivery: The delivery number, which selects the range of generated IDs. Increasing numbers
            make a correction sort after the row it corrects. Defaults to a content hash, so
            reloading the same export produces the same IDs.
    """
    files_by_layout = _group_files_by_layout(spark, path)
    headers = {name: SOURCE_HEADERS.get(name, name) for name in table.types}
    has_ids = any(table.id_column in layout.headers for layout in files_by_layout)
    required = (
        set(table.required) if has_ids else set(table.required) - {table.id_column}
    )
    df = _read_raw_columns(spark, files_by_layout, headers, required, multi_line)
    return table.conform(
        df if has_ids else _assign_row_ids(df, table.id_column, delivery), path
    )


def read_forecast_file(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read ``student_id`` and ``pred_completed`` as strings from a CSV in the main job's format."""
    files_by_layout = _group_files_by_layout(spark, path)
    df = _read_raw_columns(
        spark, files_by_layout, FORECAST_HEADERS, FORECAST_HEADERS, multi_line
    )
    return df.select(*FORECAST_HEADERS)


def _group_files_by_layout(
    spark: SparkSession, path: str
) -> dict[CsvLayout, list[str]]:
    """Group an export's files by their header line, which must fit within ``HEADER_BYTES``."""

    def detect_layout(file: str) -> CsvLayout | None:
        head = read_file_head(spark, file, HEADER_BYTES).decode(
            "utf-8-sig", errors="replace"
        )
        line = _FIRST_LINE.search(head)
        return line and CsvLayout(tuple(next(csv.reader([line[1]]))), line[2] or "\n")

    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    layouts = run_together(
        spark, [partial(detect_layout, file) for file in files], _FILES_AT_ONCE
    )
    groups = defaultdict(list)
    for file, layout in zip(files, layouts):
        if layout:
            groups[layout].append(_GLOB_METACHARACTERS.sub(r"\\\g<0>", file))
    return (
        groups if len(groups) > 1 else {next(iter(groups), CsvLayout((), "\n")): [path]}
    )


def _read_raw_columns(
    spark: SparkSession,
    files_by_layout: Mapping[CsvLayout, list[str]],
    headers: Mapping[str, str],
    required: Collection[str],
    multi_line: bool,
) -> DataFrame:
    """Read the columns in ``headers`` as strings, adding each row's file split and position."""
    names = {header: name for name, header in headers.items()}
    metadata_columns = {
        _SPLIT: format_string(
            "%s %020d", "_metadata.file_path", "_metadata.file_block_start"
        ),
        _PLACE: monotonically_increasing_id(),
    }
    dfs = []
    for (file_headers, line_sep), files in files_by_layout.items():
        require_columns(
            file_headers, [h for h in names if names[h] in required], files[0]
        )
        fields = [
            h if h in names else f"_unused_{i}" for i, h in enumerate(file_headers)
        ]
        raw_df = spark.read.csv(
            files,
            ", ".join(f"{field} string" for field in fields),
            header=True,
            escape='"',
            multiLine=multi_line,
            # Auto-detecting the separator would also normalize line endings inside quoted fields.
            lineSep=line_sep if multi_line else None,
        )
        columns = {
            names[field]: nullif(field, lit("")) for field in fields if field in names
        }
        dfs.append(raw_df.select(*alias_columns(columns | metadata_columns)))
    return union_tables(dfs)


def _assign_row_ids(df: DataFrame, id_column: str, delivery: int | None) -> DataFrame:
    """Assign consecutive IDs without shuffling the rows, regardless of how files were split."""
    if delivery is not None and not 0 <= delivery < 2**DELIVERY_BITS:
        raise ValueError(
            f"A delivery's number must be from 0 to below {2**DELIVERY_BITS}"
        )
    df = materialize(df)
    row_json = to_json(struct(*sorted(df.drop(_SPLIT, _PLACE).columns)))
    split_stats = materialize(
        df.groupBy(_SPLIT).agg(
            count("*").alias("n_lines"),
            F.min(_PLACE).alias("first_place"),
            F.sum(pmod(xxhash64(row_json), lit(2**DELIVERY_BITS))).alias("digest"),
        )
    )
    if delivery is None:
        delivery = (split_stats.agg(F.sum("digest")).first()[0] or 0) % 2**DELIVERY_BITS
    # This unpartitioned window only processes one row per file split.
    n_preceding = F.sum("n_lines").over(Window.orderBy(_SPLIT)) - col("n_lines")
    offsets = split_stats.select(
        _SPLIT, (n_preceding - col("first_place")).alias("_shift")
    )
    row_id = col(_PLACE) + col("_shift") + (delivery << LINE_BITS)
    return df.join(broadcast_if_small(offsets), _SPLIT).withColumn(id_column, row_id)


def read_exports(
    spark: SparkSession,
    directory: str,
    path_overrides: Mapping[str, str] | None = None,
    multi_line: bool = True,
    delivery: int | None = None,
) -> dict[str, DataFrame]:
    """Load the exports in a directory, keyed by table name. Registrations are optional.

    ``path_overrides`` maps table names to export paths to use instead of the defaults.
    """
    tables = {}
    for table in EXPORTED_TABLES:
        path = (path_overrides or {}).get(table.name, export_path(directory, table))
        if table is not REGISTRATIONS or exists(spark, path):
            tables[table.name] = read_export(spark, path, table, multi_line, delivery)
    return tables


def union_exports(spark: SparkSession, exports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the exports with all declared columns, keyed by ``source_table`` and ``row_id``."""
    dfs = []
    for table in EXPORTED_TABLES:
        empty_df = create_local_table(spark, [], table.schema)
        df = union_tables([empty_df, exports.get(table.name, empty_df)])
        tagged_df = df.select(lit(table.name).alias("source_table"), "*")
        dfs.append(tagged_df.withColumnRenamed(table.id_column, "row_id"))
    return union_tables(dfs)
