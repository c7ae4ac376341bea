"""Test that the deduplication jobs return the same rows as their reference SQL queries."""

import duckdb
import pytest

from termwise.llm import jobs, statements
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["near_duplicate_groups", "repeated_passages"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(jobs.table_path(medium_dir, "documents")).create_view(
            "documents"
        )
        expected = conn.sql(statement).to_arrow_table().to_pylist()
    assert_same_rows(collect_rows(job(spark, medium_dir)), expected)
