"""Tests for loading the registrar's CSV files. All students and malformed values are synthetic."""

import gzip

import pytest

from termwise.columns import MissingColumnsError
from termwise.operators.incremental import RecordIdConflictError
from termwise.operators.shapes import create_local_table
from termwise.plans.backtests import evaluate_forecast_file
from termwise.plans.reports import latest_snapshot
from termwise.plans.staging import ingest_exports, merge_delivery
from termwise.sources.exports import (
    EXPORTED_TABLES,
    LINE_BITS,
    export_path,
    read_export,
    read_exports,
    write_export,
)
from termwise.sources.tables import ADMISSIONS, RECORDS, REGISTRATIONS
from tests.support import (
    assert_same_rows,
    read_report,
    collect_rows,
    session_settings,
    write_tables,
)

RECORDS_CSV = (
    "GPA,TC_HOANTHANH,MA_SO_SV,CPA,HOC_KY,TC_DANGKY\n3.5,8,007,3.1,HK1 2023-2024,18\n"
)
ADMISSIONS_CSV = (
    "PTXT,MA_SO_SV,NAM_TUYENSINH,TOHOP_XT,DIEM_CHUAN,DIEM_TRUNGTUYEN,REMARK\n"
    "01,007,2023.0,A00,24,25.5,ignored\n"
)


def collect_with_empty_as_null(df):
    return [
        {k: None if v == "" else v for k, v in row.items()} for row in collect_rows(df)
    ]


def test_tables_round_trip_through_csv(spark, awkward_dir, tmp_path):
    for table in EXPORTED_TABLES:
        write_export(table.read(spark, awkward_dir), export_path(str(tmp_path), table))
    loaded = read_exports(spark, str(tmp_path))
    for table in EXPORTED_TABLES:
        original_df = table.read(spark, awkward_dir)
        assert loaded[table.name].dtypes == original_df.dtypes
        assert_same_rows(
            collect_rows(loaded[table.name]), collect_with_empty_as_null(original_df)
        )


def test_edge_case_strings_round_trip_through_csv(spark, tmp_path):
    texts = [
        '"',
        '""',
        '"a"',
        ' "a" ',
        "\\",
        '\\"',
        ",",
        "\r",
        "\n",
        "a\r\nb\r",
        " ",
        "\t",
        "#x",
    ]
    texts += [
        "null",
        "\x00",
        "\ufeffx",
        "\u2028",
        "\x85",
        "MA_SO_SV",
        "x" * 100_000,
        "",
        None,
    ]
    original_df = create_local_table(
        spark, [(n, *[text] * 3) for n, text in enumerate(texts)], REGISTRATIONS.schema
    )
    write_export(original_df.repartition(3), str(tmp_path / "out"))
    loaded_df = read_export(spark, str(tmp_path / "out"), REGISTRATIONS)
    assert_same_rows(collect_rows(loaded_df), collect_with_empty_as_null(original_df))


def test_jobs_run_on_exports_without_optional_columns(spark, tmp_path):
    (tmp_path / "academic_records.csv").write_text(RECORDS_CSV)
    (tmp_path / "intake.csv").write_text(ADMISSIONS_CSV)
    paths = {"admissions": str(tmp_path / "intake.csv")}
    data_dir = str(tmp_path / "tables")

    ingested_df = ingest_exports(spark, str(tmp_path), data_dir, paths)

    assert sorted(row.source_table for row in ingested_df.collect()) == [
        "academic_records",
        "admissions",
    ]
    assert {row.faculty for row in ingested_df.collect()} == {None}
    assert ADMISSIONS.read(spark, data_dir).first()[1:] == (
        "007",
        2023,
        "01",
        "A00",
        "25.5",
        "24",
    )
    snapshot_df = latest_snapshot(spark, data_dir).select(
        "student_id", "entry_score", "risk_status"
    )
    assert snapshot_df.collect() == [("007", 25.5, "high")]


@pytest.mark.parametrize("multi_line", [True, False])
def test_reads_spreadsheet_export_with_byte_order_mark(spark, tmp_path, multi_line):
    path = tmp_path / "records.csv"
    path.write_text(RECORDS_CSV, encoding="utf-8-sig", newline="\r\n")
    row = read_export(spark, str(path), RECORDS, multi_line).first()
    assert row[1:] == ("007", "HK1 2023-2024", "3.5", "3.1", "18", "8")


def test_reads_files_with_different_column_orders(spark, tmp_path):
    (tmp_path / "north [campus].csv").write_text(
        "MA_SO_SV,HOC_KY,TC_DANGKY\n001,20241,10\n"
    )
    (tmp_path / "south.csv").write_text(
        "TC_DANGKY,NOTE,MA_SO_SV,HOC_KY\n20,x,002,20241\n"
    )
    (tmp_path / "west.csv").write_text("")
    rows = read_export(spark, str(tmp_path), REGISTRATIONS).collect()
    assert sorted(row[1:] for row in rows) == [
        ("001", "20241", "10"),
        ("002", "20241", "20"),
    ]
    assert len({row.registration_id for row in rows}) == 2


def test_preserves_quoted_newlines_in_gzipped_crlf_file(spark, tmp_path):
    csv_bytes = b'MA_SO_SV,HOC_KY,TC_DANGKY\r\n"a\r\nb","c\nd",10\r\n2,20241,"12"\r\n'
    (tmp_path / "part.csv.gz").write_bytes(gzip.compress(csv_bytes))
    rows = sorted(read_export(spark, str(tmp_path), REGISTRATIONS).collect())
    assert [row[1:] for row in rows] == [("a\r\nb", "c\nd", "10"), ("2", "20241", "12")]


def test_reading_headers_triggers_no_spark_jobs(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        "registration_id,MA_SO_SV,HOC_KY,TC_DANGKY\n1,a,20241,9\n"
    )
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    jobs_before = get_job_count()
    loaded_df = read_export(spark, str(tmp_path), REGISTRATIONS)
    assert get_job_count() == jobs_before and loaded_df.collect() == [
        (1, "a", "20241", "9")
    ]


def test_generated_ids_follow_file_order_regardless_of_partitioning(spark, tmp_path):
    for name, student_ids in {"a.csv": range(100), "b.csv": range(100, 400)}.items():
        lines = "".join(f"{student_id},20241,9\n" for student_id in student_ids)
        (tmp_path / name).write_text(f"MA_SO_SV,HOC_KY,TC_DANGKY\n{lines}")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = read_export(
            spark, str(tmp_path), REGISTRATIONS, False, delivery=3
        ).collect()
    assert sorted(row[:2] for row in rows) == [
        ((3 << LINE_BITS) + n, str(n)) for n in range(400)
    ]


def test_deliveries_without_ids_are_merged_into_feature_table(spark, tmp_path):
    def ingest_and_merge(records_csv, **options):
        (tmp_path / "academic_records.csv").write_text(records_csv)
        (tmp_path / "admissions.csv").write_text(ADMISSIONS_CSV)
        ingest_exports(spark, str(tmp_path), str(tmp_path / "tables"), **options)
        merged_df = merge_delivery(spark, str(tmp_path / "tables"), str(tmp_path))
        return sorted(
            merged_df.select("term_order", "term_number", "prev_completed").collect()
        )

    second_term_csv = RECORDS_CSV.replace("HK1", "HK2")
    ingest_and_merge(RECORDS_CSV, delivery=1)
    assert (
        ingest_and_merge(second_term_csv)
        == ingest_and_merge(second_term_csv)
        == [(20231, 1, 0), (20232, 2, 8)]
    )
    assert ingest_and_merge(RECORDS_CSV.replace("HK1", "HK3"))[2:] == [(20233, 3, 8)]
    with pytest.raises(RecordIdConflictError, match="HK1 2023-2024.*HK2 2023-2024"):
        ingest_and_merge(second_term_csv, delivery=1)


def test_forecast_file_is_evaluated_against_completed_credits(spark, tmp_path, caplog):
    actuals = [("a", "20231", "10"), ("b", "20231", "4"), ("c", "20232", "9")]
    records = [
        (n, student, term, "3", "3", "12", completed)
        for n, (student, term, completed) in enumerate(actuals)
    ]
    data_dir = write_tables(tmp_path / "data", academic_records=records, admissions=[])
    path = tmp_path / "sent.csv"
    path.write_text("PRED_TC_HOANTHANH,MA_SO_SV\n13,a\n3,b\n5,c\nsoon,a\n")

    [metrics] = evaluate_forecast_file(
        spark, data_dir, str(path), 20231, str(tmp_path)
    ).collect()

    assert metrics == pytest.approx(
        (4, 1, 1, 2, 5**0.5, 2, 1 - 5 / 9, -1, 2, -3, 1, -1)
    )
    assert {row["error"] for row in read_report(tmp_path / "forecast_pairs")} == {
        "-3.0",
        "1.0",
    }
    assert len(read_report(tmp_path / "error_histogram")) == 50
    unmatched_df = evaluate_forecast_file(spark, data_dir, str(path), 20241)
    assert (
        unmatched_df.collect() == [(4, 1, 3, 0, *[None] * 8)]
        and "No student" in caplog.text
    )
    path.write_text("MA_SO_SV\na\n")
    with pytest.raises(MissingColumnsError, match="PRED_TC_HOANTHANH"):
        evaluate_forecast_file(spark, data_dir, str(path), 20231)


def test_missing_column_error_includes_column_name(spark, tmp_path):
    path = tmp_path / "records.csv"
    path.write_text(RECORDS_CSV.replace("TC_DANGKY", "CREDITS"))
    with pytest.raises(
        MissingColumnsError, match=r"records.csv lacks .*\['TC_DANGKY'\]"
    ):
        read_export(spark, str(path), RECORDS)


def test_parquet_read_validates_columns_and_casts_types(spark, tmp_path):
    df = create_local_table(
        spark, [(1, 7, "20241", 12.0)], "a int, b bigint, c string, d double"
    )
    df.toDF(*REGISTRATIONS.types).write.parquet(REGISTRATIONS.path(str(tmp_path)))
    df.write.parquet(RECORDS.path(str(tmp_path)))
    assert REGISTRATIONS.read(spark, str(tmp_path)).collect() == [
        (1, "7", "20241", "12.0")
    ]
    with pytest.raises(MissingColumnsError, match="record_id"):
        RECORDS.read(spark, str(tmp_path))
