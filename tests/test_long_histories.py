"""Tests that splitting skewed student histories avoids redundant scans of the raw records."""

from termwise.operators.sequences import SKEW_THRESHOLD_SETTING
from termwise.plans.loading import DataFolder
from tests.support import LARGE_DATA_CONF, rows_read, session_settings, write_tables

# The JVM never JIT-compiles a method whose bytecode exceeds this size, however often it is called.
MAX_COMPILED_BYTES = 8_000


def test_skewed_histories_are_extracted_in_one_scan(spark, tmp_path):
    students = ["shared"] * 100 + [f"s{n}" for n in range(9_900)]
    records = [
        (n, student, "20221", "3", "3", "10", "8") for n, student in enumerate(students)
    ]
    data = DataFolder(
        spark, write_tables(tmp_path, academic_records=records, admissions=[])
    )
    results = []

    with session_settings(spark, {SKEW_THRESHOLD_SETTING: "50"}):
        n_read = rows_read(spark, lambda: results.append(data.stored_features()))

    # Expect three scans: one to count rows per student, one for skewed keys and one for the rest.
    assert n_read < 3.5 * len(records)
    skewed_df = (
        results[0]
        .filter("student_id = 'shared'")
        .select("row_id", "total_credits_failed")
    )
    assert sorted(skewed_df.collect()) == [(n, 2 * n) for n in range(100)]


def test_skewed_history_codegen_stays_within_jit_limit(spark, awkward_dir):
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        sets_df = DataFolder(spark, awkward_dir).roster.along_histories(
            lambda part, _: part.sets()
        )
        debug_package = getattr(
            spark._jvm.org.apache.spark.sql.execution.debug, "package"
        )
        stages = debug_package.codegenStringSeq(
            sets_df._jdf.queryExecution().executedPlan()
        )
    method_sizes = [
        stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())
    ]
    assert 0 < max(method_sizes) <= MAX_COMPILED_BYTES
