"""Exact arithmetic and string formatting for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import MONEY

CENTS_WIDTH = 10


def to_money(amount: Column | str) -> Column:
    """Cast an amount to `MONEY`, treating null as 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return to_money(F.sum(amount))


def cents(amount: Column) -> Column:
    """Convert a dollar amount to integer cents."""
    return (amount * 100).cast("bigint")


def format_cents(amount: Column) -> Column:
    """Format as cents, zero-padded or truncated to ten characters: 12.50 becomes `0000001250`."""
    return F.lpad(cents(amount).cast("string"), CENTS_WIDTH, "0")


def format_amount(amount: Column) -> Column:
    """Format an amount as its shortest decimal string: `12.5`, `100`, `.5`, `-.5`, `0`."""
    without_trailing_zeros = F.regexp_replace(
        amount.cast(MONEY).cast("string"), r"\.00$|0$", ""
    )
    return F.regexp_replace(without_trailing_zeros, r"^(-?)0\.", "$1.")
