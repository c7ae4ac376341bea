"""The cleaning stream scans large batches once and prefilters admissions for small batches."""

import pytest

from termwise.operators.joins import build_key_prefilter
from termwise.plans.sql import load_statement
from termwise.streaming.arrivals import Inbox
from termwise.streaming.jobs import stream_clean_records
from tests.support import (
    assert_same_rows,
    collect_rows,
    rows_read,
    run_sql,
    shuffled_bytes,
    write_tables,
)


def make_records(n_records):
    return [
        (n, f"s{n % 1_000}", "20221", "3", "3", "10", "8") for n in range(n_records)
    ]


def clean_and_measure(spark, base_dir, records, n_admitted, measure=rows_read):
    """Clean the records in one batch, verify the output and return the metric from ``measure``."""
    student_ids = [None, "", "s0", *(f"s{n}" for n in range(n_admitted))]
    admissions = [
        (n, student_id, 2020, *[None] * 7) for n, student_id in enumerate(student_ids)
    ]
    data_dir = write_tables(
        base_dir / "data", academic_records=records, admissions=admissions
    )
    source = Inbox(write_tables(base_dir / "inbox", academic_records=records))
    args = (spark, data_dir, source, str(base_dir / "out"))
    results = []
    metric = measure(spark, lambda: results.append(stream_clean_records(*args)))
    assert_same_rows(
        collect_rows(results[0]), run_sql(load_statement("clean_records"), data_dir)
    )
    return metric


def test_batch_larger_than_admissions_is_scanned_once(spark, tmp_path, as_if_large):
    assert (
        10_000
        < clean_and_measure(spark, tmp_path, make_records(10_000), n_admitted=900)
        < 11_000
    )


def test_small_batch_shuffles_only_matching_admissions(spark, tmp_path, as_if_large):
    baseline_bytes = clean_and_measure(
        spark, tmp_path / "few", make_records(10), 1_000, shuffled_bytes
    )
    scaled_bytes = clean_and_measure(
        spark, tmp_path / "many", make_records(10), 10_000, shuffled_bytes
    )
    assert 0 < scaled_bytes <= 1.1 * baseline_bytes


def test_prefilter_applies_when_batch_size_is_unknown(spark):
    batch_df = spark.sparkContext.parallelize([(3,)], 1).toDF("id long")
    lookup_df = spark.range(10)
    assert build_key_prefilter(batch_df, "id", for_table=lookup_df)(
        lookup_df
    ).collect() == [(3,)]


@pytest.mark.parametrize("n_admitted", [0, 10_000], ids=["whole", "cut"])
def test_handles_null_duplicate_and_empty_records(spark, tmp_path, n_admitted):
    # The malformed values are synthetic.
    malformed = [
        (-n, student_id, "??", "x", None, "5", "")
        for n, student_id in enumerate([None, "", " s0"], 1)
    ]
    clean_and_measure(
        spark,
        tmp_path,
        [*make_records(1_000), *malformed, *malformed, (-9, *[None] * 6)],
        n_admitted,
    )


def test_handles_empty_batch(spark, tmp_path):
    clean_and_measure(spark, tmp_path, [], n_admitted=0)
