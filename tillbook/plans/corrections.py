"""Jobs that detect and correct errors in past settlements."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import corrections, settle
from tillbook.operators.carry import PayDay
from tillbook.operators.joins import lookup
from tillbook.plans.counters import preserve_id_counter
from tillbook.schemas import (
    BIGINT,
    FEED,
    LEDGER,
    MERCHANTS,
    MONEY,
    PARAMETERS,
    RUNS,
    SETTLEMENTS,
    TERMINALS,
    Table,
    build_schema,
)
from tillbook.settings import CLASSIC, Rules
from tillbook.sources.books import Books
from tillbook.sources.scratch import materialise

REVERSALS = Table("reversals", SETTLEMENTS.schema)
ADJUSTMENTS = Table("adjustments", build_schema(merchant_id=BIGINT, adjustment=MONEY))


def audit_history(books: Books, rules: Rules = CLASSIC) -> DataFrame:
    """Recompute each successful day's payouts from the ledger and compare with the booked payouts.

    All days are computed in one pass using the current minimum. No table is modified.
    """
    minimum = settle.daily_minimum(books.read(PARAMETERS))
    run_starts = corrections.first_successes(books.read(RUNS))
    pay_days = [
        PayDay(
            ts.date(),
            settle.NO_MINIMUM if settle.is_minimum_waived(ts, rules) else minimum,
        )
        for ts in run_starts
    ]
    tables = books.read_all(LEDGER, TERMINALS, MERCHANTS)
    expected = corrections.recomputed_payouts(*tables, run_starts, pay_days)
    return corrections.compare_payouts(expected, books.read(SETTLEMENTS))


def true_up(books: Books) -> DataFrame:
    """Compute each merchant's underpayment or overpayment, and overwrite `ADJUSTMENTS`."""
    tables = books.read_all(FEED, SETTLEMENTS, TERMINALS, MERCHANTS)
    totals = materialise(
        corrections.merchant_true_up(books.settled_ledger(), *tables), "true-up"
    )
    with books.change() as change:
        change.replace(
            ADJUSTMENTS, totals.filter("adjustment != 0").select(*ADJUSTMENTS.columns)
        )
    return totals


def reverse_day(books: Books, day: date) -> DataFrame:
    """Move a day's payouts to `REVERSALS`, and reopen their transactions for a later run.

    Returns the full ledger, with each reopened row's former reference in `released_ref`.
    A reference shared with another day's payout remains valid. Cancelled references are never
    reissued. A single scan finds the ledger files containing reopened rows, regardless of how many
    days have been settled, and only those files are rewritten.
    """
    settlements, ledger = books.read_all(SETTLEMENTS, LEDGER)
    is_cancelled = F.col("settle_date").eqNullSafe(day)
    references = settlements.groupBy("lodge_ref").agg(
        F.bool_and(is_cancelled).alias("is_free")
    )
    released_refs = references.filter("is_free AND lodge_ref IS NOT NULL").select(
        "lodge_ref"
    )
    released_refs = materialise(
        released_refs.withColumn("released_ref", F.col("lodge_ref")), "released"
    )

    def clear_released_refs(df: DataFrame) -> DataFrame:
        return lookup(df, released_refs, "lodge_ref").selectExpr(
            *FEED.columns,
            "IF(released_ref IS NULL, lodge_ref, NULL) AS lodge_ref",
            "released_ref"
        )

    def filter_released_rows(df: DataFrame) -> DataFrame:
        min_ref, max_ref = map(
            F.lit, released_refs.agg(F.min("lodge_ref"), F.max("lodge_ref")).head()
        )
        in_range = df.filter(F.col("lodge_ref").between(min_ref, max_ref))
        return lookup(in_range, released_refs, "lodge_ref", "left_semi")

    if not settlements.filter(is_cancelled).isEmpty():
        with books.change() as change:
            preserve_id_counter(change, SETTLEMENTS)
            change.append(REVERSALS, settlements.filter(is_cancelled))
            change.replace(SETTLEMENTS, settlements.filter(~is_cancelled))
            rows_to_rewrite = change.withdraw_files(LEDGER, filter_released_rows)
            change.append(
                LEDGER, clear_released_refs(rows_to_rewrite).drop("released_ref")
            )
            # The set of transactions is unchanged, so the ledger's metadata is still valid.
            change.note(LEDGER, **books.notes(LEDGER))
    return clear_released_refs(ledger)
