"""Numeric parsing for dirty text, and null-preserving arithmetic."""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    ltrim,
    octet_length,
    rint,
    try_divide,
    when,
)

# Matches a decimal with optional sign, point, exponent and surrounding ASCII whitespace.
# A bare cast would also accept 'NaN', 'inf' and '1.5d'.
DECIMAL_TEXT = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# No grade, score or credit count is this large, so such values are treated as invalid.
MAGNITUDE_LIMIT = 1e9
# Numbers with at most this many digits are always below MAGNITUDE_LIMIT.
_SHORT_DIGITS = 9


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for invalid input."""
    use_fast_path = _is_short_string_of(text, "." + digits)
    return when(use_fast_path, text.try_cast("double")).otherwise(_parse_decimal(text))


def parse_credits(text: Column) -> Column:
    """Parse a string as integer credits, truncating toward zero. Invalid input becomes 0."""
    parsed_integer = when(_is_short_string_of(text, digits), text.cast("long"))
    return coalesce(parsed_integer, _parse_decimal(text).cast("long"), lit(0))


def _is_short_string_of(text: Column, characters: str) -> Column:
    """Return whether ``text`` is short and contains only ``characters``.

    Such values can skip the regex and magnitude checks.
    """
    text = text.cast("string")
    return octet_length(text).between(1, _SHORT_DIGITS) & (
        ltrim(text, lit(characters)) == ""
    )


def _parse_decimal(text: Column) -> Column:
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL_TEXT) & (F.abs(value) < MAGNITUDE_LIMIT), value)


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, matching NumPy: 6.25 becomes 6.2 at one decimal place."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def percent(part: Column, total: Column) -> Column:
    """Return ``part / total * 100``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100
