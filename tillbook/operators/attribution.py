"""Attribute transactions to the merchant that is paid for them, via their terminal."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialise


def owned_terminals(terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return the terminals that belong to one of `merchants`."""
    return lookup(
        terminals, merchants.select("merchant_id"), "merchant_id", "left_semi"
    )


def per_terminal(merchant_rows: DataFrame, terminals: DataFrame) -> DataFrame:
    """Build a lookup table that repeats each merchant's few rows for each of its terminals.

    The result is materialised because Spark overestimates the size of a join and would shuffle the
    transactions even when this table is small enough to broadcast.
    """
    return materialise(
        lookup(terminals, merchant_rows, "merchant_id", "inner"), "per-terminal"
    )


def attribute_to_merchant(
    transactions: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Add the merchant's columns to each row. Unmatched rows are dropped unless `how` is 'left'."""
    attributed = lookup(
        transactions, per_terminal(merchants, terminals), "terminal_id", how
    )
    return attributed.select(*transactions.columns, *merchants.columns)


def merchant_transactions(
    ledger: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    merchant_ids: DataFrame,
) -> DataFrame:
    """Filter the ledger to terminals of the known merchants in `merchant_ids`."""
    requested_ids = merchant_ids.select("merchant_id").distinct()
    merchant_terminals = owned_terminals(
        terminals, merchants.join(requested_ids, "merchant_id", "left_semi")
    )
    return lookup(ledger, merchant_terminals, "terminal_id", "left_semi").select(
        *ledger.columns
    )


def sum_by_merchant(
    transactions: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    *,
    by: Sequence[Column | str] = (),
    sums: Mapping[str, Column | str] | None = None,
    minima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Compute `row_count`, `sums` and `minima` per known merchant and `by`, with merchant columns.

    Rows are pre-aggregated per terminal, so raw transactions are never shuffled or joined and busy
    terminals cause no skew. `by` must have low cardinality per terminal, such as days.
    """
    sums, minima = sums or {}, minima or {}
    terminal_aggregates = transactions.groupBy(*by, "terminal_id").agg(
        F.count("*").alias("row_count"),
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.min(value).alias(name) for name, value in minima.items()),
    )
    return (
        terminal_aggregates.join(terminals, "terminal_id")
        .groupBy("merchant_id", *terminal_aggregates.columns[: len(by)])
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", *sums)),
            *(F.min(name).alias(name) for name in minima),
        )
        .join(merchants, "merchant_id")
    )
