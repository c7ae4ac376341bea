"""Parsing an invalid term label costs about the same as a valid one that needs a pattern search."""

from pyspark.sql.functions import col, concat, lit, repeat

from termwise.functions.terms import INVALID_TERM, term_order
from tests.support import measure_cpu_time


def test_labels_without_year_are_not_much_slower_to_parse(spark):
    def measure_parse_time(label, expected):
        term = concat(lit(label), repeat(lit(" "), (col("id") % 2).cast("int")))
        df = spark.range(200_000, numPartitions=1).filter(term_order(term) == expected)
        assert df.count() == 200_000
        return min(measure_cpu_time(spark, df.count) for _ in range(3))

    assert measure_parse_time("on leave", INVALID_TERM) < 3 * measure_parse_time(
        "2023-2024 HK1", 20231
    )
