"""The academic calendar: reading and writing term labels such as 'HK1 2023-2024'."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_substr,
    replace,
    try_subtract,
    when,
)

INVALID_TERM = 0
TERMS_PER_YEAR = 2
AS_OF_YEAR = 2026

# Supported term label formats.
TERM_PREFIX = "HK"
STANDARD_LABEL_PATTERN = r"\AHK\d \d{4}-"
ONLY_DIGITS = r"\A\s*+\d++\s*+\z"
FOUR_DIGIT_RUN = r"(?<!\d)\d{4}(?!\d)"
ONE_DIGIT_RUN = r"(?<!\d)\d(?!\d)"
NUMBER_THEN_YEAR = r"\A\s*+((?:HK)*+(?:\d(?:HK)*+){1,9})\s++(\d{1,9})(?![^\s-])"


def term_order(term: Column) -> Column:
    """A key that sorts terms in time: 20231 for 'HK1 2023-2024', '2023-2024 HK1' and '20231'.

    The first four-digit run is the year and the first one-digit run the term.
    Text without both gives 0, which sorts before every real term.
    """
    # A failed match must return null: casting an empty string costs an exception per row.
    year = regexp_substr(term, lit(FOUR_DIGIT_RUN)).cast("int")
    term_number = regexp_substr(term, lit(ONE_DIGIT_RUN)).cast("int")
    # The first branch is only a fast path: it skips both regex searches for nearly every row.
    standard_key = term.substr(5, 4).cast("int") * 10 + term.substr(3, 1).cast("int")
    sort_key = (
        when(term.rlike(STANDARD_LABEL_PATTERN), standard_key)
        .when(term.rlike(ONLY_DIGITS), term.try_cast("int"))
        .otherwise(year * 10 + term_number)
    )
    return coalesce(sort_key, lit(INVALID_TERM))


def term_year(term: Column) -> Column:
    """Return the start year of a standard term label, or 0 for any other text."""
    return _parse_label_part(term, regexp_extract(term, NUMBER_THEN_YEAR, 2))


def term_no(term: Column) -> Column:
    """Return the term number within the year for a standard label, or 0 for any other text."""
    first_token = regexp_extract(term, NUMBER_THEN_YEAR, 1)
    return _parse_label_part(term, replace(first_token, lit(TERM_PREFIX)))


def _parse_label_part(term: Column, digits: Column) -> Column:
    return when(term.rlike(NUMBER_THEN_YEAR), digits.try_cast("int")).otherwise(0)


def term_label(year: Column, term_number: Column) -> Column:
    """Format a standard term label, or return null if ``year`` is 0."""
    label = concat(lit(TERM_PREFIX), term_number, lit(" "), year, lit("-"), year + 1)
    return when(year != 0, label)


def terms_since_admission(
    admit_year: Column, year: Column, term_number: Column
) -> Column:
    """Return the student's 1-based term index since admission, or 0 if either year is unknown."""
    elapsed = TERMS_PER_YEAR * (year.cast("long") - admit_year) + term_number
    has_both_years = admit_year.isNotNull() & (year != 0)
    return when(has_both_years, greatest(elapsed, lit(1))).otherwise(0)


def years_since_admission(admit_year: Column, as_of_year: int = AS_OF_YEAR) -> Column:
    """Return the years from admission to ``as_of_year``, which is fixed for reproducibility."""
    return try_subtract(lit(as_of_year), admit_year)
