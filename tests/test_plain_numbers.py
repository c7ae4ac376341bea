"""Tests that the fast path for short numeric strings skips the regex and gives the same results."""

import re
from itertools import product

from pyspark.sql.functions import col

from termwise.functions import numbers
from termwise.operators.shapes import create_local_table


def parse_numbers(spark, texts):
    df = create_local_table(spark, zip(texts), "text string")
    text = col("text")
    rows = df.select(
        text, numbers.parse_number(text), numbers.parse_credits(text)
    ).collect()
    return {text: (number, credits) for text, number, credits in rows}


def test_simple_numbers_parse_without_regex(spark, monkeypatch):
    monkeypatch.setattr(numbers, "DECIMAL_TEXT", "(?!)")
    expected = {
        "18": (18.0, 18),
        "007": (7.0, 7),
        "999999999": (999_999_999.0, 999_999_999),
    }
    assert parse_numbers(spark, expected) == expected
    assert parse_numbers(spark, ["3.25"])["3.25"][0] == 3.25


def test_fast_path_matches_regex_parsing(spark):
    # Synthetic inputs: every short combination of digits, decimal points and other characters.
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("09.-d ", repeat=length)
    ]
    texts += [
        "999999999",
        "1000000000",
        "0000000012",
        "999999999.9",
        "1.2.3",
        "١٢",
        "1\x00",
    ]

    def parse_with_regex(text):
        is_decimal = re.fullmatch(r" *-?([0-9]+\.?[0-9]*|\.[0-9]+) *", text)
        if not is_decimal or abs(float(text)) >= numbers.MAGNITUDE_LIMIT:
            return None, 0
        return float(text), int(float(text))

    expected = {text: parse_with_regex(text) for text in texts} | {None: (None, 0)}
    assert parse_numbers(spark, expected) == expected
