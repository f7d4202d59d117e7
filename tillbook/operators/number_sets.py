"""Bitmap sets of transaction numbers, with 64 consecutive numbers per word.

Transaction numbers are nearly contiguous, so bit-packing reduces shuffle size by up to 64x, and
duplicates collapse to a single bit. Membership is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup

_WORD = "shiftright(transaction_nr, 6) AS _word"
_BIT = "shiftleft(1L, CAST(transaction_nr & 63 AS INT))"


def build_number_bitmap(df: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """Build a bitmap of the transaction numbers that are in `df` but not in `without`."""
    bitmasks = df.selectExpr(_WORD, f"{_BIT} AS _added", "0L AS _removed")
    if without is not None:
        bitmasks = bitmasks.union(without.selectExpr(_WORD, "0L", _BIT))
    return (
        bitmasks.filter("_word IS NOT NULL")
        .groupBy("_word")
        .agg(F.expr("bit_or(_added) & ~bit_or(_removed) AS _bits"))
        .filter("_bits != 0")
    )


def with_membership(df: DataFrame, bitmap: DataFrame, output_col: str) -> DataFrame:
    """Add a non-null flag, `output_col`, that is true if the transaction number is in `bitmap`."""
    joined = lookup(df.selectExpr("*", _WORD), bitmap, "_word")
    return joined.selectExpr(
        *df.columns, f"((_bits & {_BIT}) != 0) IS TRUE AS {output_col}"
    )


def number_runs(bitmap: DataFrame) -> DataFrame:
    """Return the `first` and `last` number of each contiguous range within a bitmap word."""

    def decode_mask(mask: str) -> str:
        bit_positions = f"filter(sequence(0, 63), place -> bit_get({mask}, place) = 1)"
        return f"transform({bit_positions}, place -> shiftleft(_word, 6) + place)"

    run_bounds = bitmap.selectExpr(
        f"{decode_mask('_bits & ~shiftleft(_bits, 1)')} AS first",
        f"{decode_mask('_bits & ~shiftrightunsigned(_bits, 1)')} AS last",
    )
    return run_bounds.select(F.inline(F.arrays_zip("first", "last")))
