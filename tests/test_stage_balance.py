"""Stage output is balanced across tasks, even when a shared student ID causes skew."""

from pyspark.sql.functions import input_file_name

from termwise.operators import sequences
from termwise.plans.staging import write_cleaned_stage, write_feature_stage
from termwise.sources.tables import RECORDS
from tests.support import session_settings, write_file, write_tables


def test_skewed_student_id_is_split_across_write_tasks(spark, tmp_path, as_if_large):
    admission = (1, "shared", 2020, "1", "A00", "20", "18", "IT", "V1", "Science")
    data_dir = write_tables(tmp_path / "data", admissions=[admission])
    (records_dir := tmp_path / "data" / "academic_records.parquet").mkdir()
    for part in range(4):
        records = [
            (n, "shared", "20221", "3", "3", "10", "8") for n in range(part, 400, 4)
        ]
        write_file(records_dir / f"{part}.parquet", RECORDS, records)

    cleaned_df = write_cleaned_stage(spark, data_dir, str(tmp_path / "out"))

    file_counts = (
        cleaned_df.filter("admission_id = 1")
        .groupBy(input_file_name())
        .count()
        .collect()
    )
    row_counts = [row["count"] for row in file_counts]
    assert sum(row_counts) == 400 and max(row_counts) <= 200


def test_rows_per_task_are_bounded_with_few_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", admissions=[])
    (records_dir := tmp_path / "data" / "academic_records.parquet").mkdir()
    records = [
        (n, f"s{n // 2}", f"2022{1 + n % 2}", "3", "3", "10", "8") for n in range(1_000)
    ]
    write_file(records_dir / "0.parquet", RECORDS, records)
    expected = sorted(
        write_feature_stage(spark, data_dir, str(tmp_path / "whole")).collect()
    )

    monkeypatch.setattr(sequences, "TASK_ROWS", 100)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        for write_stage in (write_cleaned_stage, write_feature_stage):
            stage_df = write_stage(spark, data_dir, str(tmp_path / "out"))
            file_counts = stage_df.groupBy(input_file_name()).count().collect()
            assert max(row["count"] for row in file_counts) <= 150
    assert sorted(stage_df.collect()) == expected
