"""Jobs that persist tables for downstream jobs: ingested exports, cleaned rows and features."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from termwise.columns import RECORD_KEY, ROW_KEY, TEST, TRAIN
from termwise.concurrency import run_together
from termwise.models.inputs import ModelMatrix, build_matrix
from termwise.operators.cleaning import clean_records, clean_registrations
from termwise.operators.features import (
    add_features,
    find_skewed_students,
    stacked_order,
)
from termwise.operators.incremental import (
    changed_features,
    require_consistent_ids,
    filter_new_records,
)
from termwise.operators.joins import broadcast_if_small, build_key_prefilter
from termwise.operators.roster import Roster, Transform
from termwise.operators.sequences import LongGroups
from termwise.operators.splits import in_set, random_set_type, union_sets
from termwise.plans.loading import DataFolder
from termwise.sources.exports import EXPORTED_TABLES, read_exports, union_exports
from termwise.sources.keyed_table import KeyedTable
from termwise.sources.reports import OutputFolder
from termwise.sources.run_log import RUN_LOG, RunLog, read_wide_cells
from termwise.sources.stages import Stage
from termwise.sources.tables import EXPERIMENT_RUNS, IMPORTED_RUNS
from termwise.workspace import temporary_tables

logger = logging.getLogger(__name__)

CLEANED_STAGE = "cleaned_stage"
FEATURE_STAGE = "feature_stage"
FEATURE_TABLE = "feature_table"


def ingest_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    paths: Mapping[str, str] | None = None,
    multi_line: bool = True,
    delivery: int | None = None,
) -> DataFrame:
    """Convert a directory of CSV exports into the Parquet tables that all other jobs read.

    Returns the union of all ingested tables. ``paths``, ``multi_line`` and ``delivery`` are passed
    to :func:`termwise.sources.exports.read_exports`.
    """
    output_path = OutputFolder(spark, output_dir).path()
    export_dfs = read_exports(spark, data_dir, paths, multi_line, delivery)
    tables = [table for table in EXPORTED_TABLES if table.name in export_dfs]
    writes = [
        partial(
            export_dfs[table.name].write.parquet,
            table.path(output_path),
            mode="overwrite",
        )
        for table in tables
    ]
    run_together(spark, writes)
    return union_exports(
        spark, {table.name: table.read(spark, output_path) for table in tables}
    )


def import_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the past training runs in ``data_dir`` to the run log and return the full log.

    Also writes the ``run_log_wide`` report, which has one column per field.
    """
    output = OutputFolder(spark, output_dir)
    run_log = RunLog(spark, output.path(RUN_LOG))
    run_log.append(EXPERIMENT_RUNS.read(spark, data_dir))
    run_log.export_wide(output)
    return run_log.long()


def experiment_log_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the experiment runs, then other teams' imported runs, and export the log in wide format.

    Returns every cell read back from the ``run_log_wide`` report, including empty cells.
    """
    output = OutputFolder(spark, output_dir)
    run_log = RunLog(spark, output.path(RUN_LOG))
    for table in (EXPERIMENT_RUNS, IMPORTED_RUNS):
        if table.is_in(spark, data_dir):
            run_log.append(table.read(spark, data_dir))
    return read_wide_cells(spark, output, run_log.export_wide(output))


def write_cleaned_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean records and registrations without dropping rows, and write both for the feature stage.

    Registrations keep their original term label. A rerun overwrites both tables.
    """

    def clean_roster(roster: Roster, _: LongGroups) -> DataFrame:
        training_df = clean_records(
            roster.records, roster.admissions, keep_empty_terms=True
        )
        scoring_df = clean_registrations(
            roster.registrations, roster.admissions, term=None
        )
        return union_sets(training_df.withColumn("set_type", lit(TRAIN)), scoring_df)

    # Tasks sort for both the join and the write, so a skewed student ID must be split across tasks.
    cleaned_df = DataFolder(spark, data_dir, with_scoring=True).roster.along_histories(
        clean_roster
    )
    stage = Stage(spark, OutputFolder(spark, output_dir).path(CLEANED_STAGE))
    stage.write(cleaned_df.drop("admission_gap"))
    return stage.read()


def write_feature_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute features across both cleaned-stage tables and write the result as two tables.

    The raw tables are read only if ``output_dir`` has no cleaned stage yet.
    """
    output = OutputFolder(spark, output_dir)
    cleaned_stage = Stage(spark, output.path(CLEANED_STAGE))
    if not cleaned_stage.is_saved():
        write_cleaned_stage(spark, data_dir, output.path())
    feature_stage = Stage(spark, output.path(FEATURE_STAGE))
    with temporary_tables(spark) as store:
        feature_stage.write(_with_features(cleaned_stage.read(), store))
    return feature_stage.read()


def _with_features(df: DataFrame, store: Transform) -> DataFrame:
    """Add feature columns to the rows of a persisted stage, handling skewed students separately."""
    skew = find_skewed_students(df)
    order = stacked_order()
    non_skewed_df = skew.deal_others(
        df.filter(~skew.rows) if skew.exist else df, ["student_id"]
    )
    features_df = add_features(non_skewed_df, order, LongGroups(lit(False), n_runs=0))
    if not skew.exist:
        return features_df
    # Materialize the skewed rows: splitting reads them twice, and selecting them takes a full scan.
    skewed_df = store(df.filter(skew.rows))
    return features_df.unionByName(
        add_features(skewed_df, order, LongGroups(lit(True), skew.n_runs))
    )


def load_saved_matrix(
    spark: SparkSession, data_dir: str, output: OutputFolder
) -> ModelMatrix:
    """Load the feature stage as a model matrix, with a random 20% of training rows tagged VALID.

    Builds the stage first if it does not exist yet.
    """
    stage = Stage(spark, output.path(FEATURE_STAGE))
    if not stage.is_saved():
        write_feature_stage(spark, data_dir, output.path())
    set_type = when(in_set(TEST), TEST).otherwise(random_set_type(ROW_KEY))
    return build_matrix(stage.read().withColumn("set_type", set_type))


def merge_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a new batch of term records into the persistent ``feature_table``.

    ``data_dir`` contains the batch's records and all admissions.
    """
    table = get_feature_table(
        spark, OutputFolder(spark, output_dir).path(FEATURE_TABLE)
    )
    merge_records(DataFolder(spark, data_dir).roster, table)
    return table.read()


def get_feature_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the incrementally merged feature table in ``folder``, laid out for student lookups."""
    return KeyedTable(spark, folder, RECORD_KEY, looked_up_by=["student_id"])


def merge_records(delivery: Roster, table: KeyedTable) -> None:
    """Insert raw records into a feature table and recompute the affected students' later rows.

    The first batch creates the table. A correction is inserted alongside the row it corrects.
    Existing records are skipped, so the merge is idempotent and safe to restart; an existing ID
    with different content raises an error. Only rows for students in the batch are shuffled.
    """
    if not table.exists():
        table.replace(delivery.feature_table())
        return
    with temporary_tables(table.spark) as store:
        student_filter = build_key_prefilter(
            delivery.records, "student_id", store=store
        )
        batch_df = store(
            clean_records(delivery.records, student_filter(delivery.admissions))
        )
        target_ids = table.read(build_key_prefilter(batch_df, "record_id")).select(
            "record_id"
        )
        matched_ids = store(
            batch_df.select("record_id").join(target_ids, "record_id", "left_semi")
        )
        matched_id_filter = build_key_prefilter(matched_ids, "record_id")
        require_consistent_ids(
            matched_id_filter(batch_df), table.read(matched_id_filter)
        )
        new_records_df = filter_new_records(batch_df, broadcast_if_small(matched_ids))
        if new_records_df.isEmpty():
            logger.info("%s already holds every delivered record", table.folder)
        else:
            table.upsert(
                changed_features(new_records_df, table.read(student_filter), store)
            )
