"""The feature stage avoids redundant scans of the cleaned stage."""

from termwise.operators.sequences import SKEW_THRESHOLD_SETTING
from termwise.plans.sql import load_statement
from termwise.plans.staging import write_cleaned_stage, write_feature_stage
from tests.support import (
    assert_same_rows,
    collect_rows,
    rows_read,
    run_sql,
    session_settings,
    write_tables,
)


def test_cleaned_stage_is_scanned_once_for_skewed_rows(spark, tmp_path):
    student_ids = ["shared", None] * 100 + [f"s{n}" for n in range(9_800)]
    records = [
        (n, student_id, "20221", "3", "3", "10", "8")
        for n, student_id in enumerate(student_ids)
    ]
    data_dir = write_tables(tmp_path / "data", academic_records=records, admissions=[])
    args = (spark, data_dir, str(tmp_path / "out"))
    results = []
    write_cleaned_stage(*args)

    with session_settings(spark, {SKEW_THRESHOLD_SETTING: "50"}):
        n_read = rows_read(spark, lambda: results.append(write_feature_stage(*args)))

    # Expect three scans: count rows per student, read the skewed keys, and read the rest.
    assert n_read < 3.5 * len(records)
    null_key_df = (
        results[0].filter("student_id IS NULL").select("row_id", "total_credits_failed")
    )
    assert sorted(null_key_df.collect()) == [(2 * n + 1, 2 * n) for n in range(100)]


def test_skew_handling_preserves_null_duplicate_and_empty_rows(
    spark, tmp_path, as_if_large
):
    # The malformed values and duplicate admissions are synthetic.
    values = [("20221", "3", "3", "10", "8"), (None,) * 5, ("??", "x", "", "0", "-1")]
    student_ids = [None] * 15 + [""] * 15 + ["readmitted"] * 4 + ["ordinary"]
    data_dir = write_tables(
        tmp_path,
        academic_records=[
            (n, student_id, *values[n % 3]) for n, student_id in enumerate(student_ids)
        ],
        admissions=[(n, "readmitted", *[None] * 8) for n in range(4)],
        registrations=[(1, None, "20222", "12"), (2, "readmitted", None, None)],
    )
    feature_rows = collect_rows(write_feature_stage(spark, data_dir))
    assert_same_rows(feature_rows, run_sql(load_statement("feature_stage"), data_dir))
