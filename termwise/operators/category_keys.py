"""Bit-packing of an admission's categorical columns into a single integer key.

Every term record repeats its admission's categories. As strings, they would be copied in every
sort, written out and looked up again for each record. The packed key is computed once per
admission, and the string value or code is recovered with an array lookup.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    shiftleft,
    shiftright,
    split,
    unhex,
)

from termwise.columns import CATEGORY_KEY
from termwise.functions.bands import MISSING_CATEGORY
from termwise.operators.encoding import (
    CODES_SCHEMA,
    UNSEEN_CODE,
    encode_categories,
    melt_categories,
    code_name,
)
from termwise.operators.shapes import create_local_table

# Bits reserved for each column's value index, out of the key's 63 usable bits.
COLUMN_BITS = 12

_MISSING_HEX = MISSING_CATEGORY.encode().hex().upper()


@dataclass(frozen=True)
class CategoryKeys:
    """The vocabulary of each categorical column, hex-encoded to preserve arbitrary bytes.

    The missing value has index 0, so a null key decodes to missing in every column.
    """

    values: Mapping[str, Sequence[str]]

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> "CategoryKeys | None":
        """Run a Spark job to collect the vocabularies; return None if they don't fit in a key."""
        limit = 2**COLUMN_BITS - 1
        distinct_df = melt_categories(df, columns).distinct()
        rows = distinct_df.select("column_name", F.hex("category")).take(
            len(columns) * limit + 1
        )
        vocabs = {
            name: {value for column, value in rows if column == name}
            for name in columns
        }
        if len(columns) * COLUMN_BITS > 63 or any(
            len(vocab) > limit for vocab in vocabs.values()
        ):
            return None
        return cls(
            {
                name: [_MISSING_HEX, *sorted(vocab - {_MISSING_HEX})]
                for name, vocab in vocabs.items()
            }
        )

    def fold(self, df: DataFrame) -> DataFrame:
        """Replace the categories with ``CATEGORY_KEY``. All values must be in the vocabularies."""
        columns = list(self.values)
        entries = [
            (name, v, i) for name in columns for i, v in enumerate(self.values[name])
        ]
        lookup = create_local_table(df.sparkSession, entries, CODES_SCHEMA)
        lookup = lookup.withColumn("category", _decode_hex(col("category")))
        key = sum(
            shiftleft(col(code_name(name)).cast("long"), self._shift(name))
            for name in columns
        )
        other_cols = df.drop(*columns).columns
        return encode_categories(df, lookup, columns).select(
            *other_cols, key.alias(CATEGORY_KEY)
        )

    def texts(self) -> dict[str, Column]:
        """Decode the packed key to category strings, with a placeholder for missing values."""
        return {
            name: _decode_hex(self._pick(name, vocab))
            for name, vocab in self.values.items()
        }

    def codes(self, codes: DataFrame) -> dict[str, Column]:
        """Decode the packed key to code columns, using a lookup table fitted on a row subset."""
        entries = codes.select("column_name", F.hex("category"), "code").collect()
        code_map = {(name, value): code for name, value, code in entries}

        def build_code_column(name: str) -> Column:
            lookup = [
                str(code_map.get((name, value), UNSEEN_CODE))
                for value in self.values[name]
            ]
            return coalesce(self._pick(name, lookup, "int"), lit(UNSEEN_CODE))

        return {code_name(name): build_code_column(name) for name in self.values}

    def _shift(self, name: str) -> int:
        return list(self.values).index(name) * COLUMN_BITS

    def _pick(
        self, name: str, lookup: Sequence[str], data_type: str = "string"
    ) -> Column:
        # A single literal is much faster to build than one per value, and Spark splits it once.
        lookup_array = split(lit(",".join(lookup)), ",").cast(f"array<{data_type}>")
        shifted = shiftright(coalesce(CATEGORY_KEY, lit(0)), self._shift(name))
        return get(lookup_array, shifted.bitwiseAND(2**COLUMN_BITS - 1).cast("int"))


def _decode_hex(hex_col: Column) -> Column:
    return unhex(hex_col).cast("string")
