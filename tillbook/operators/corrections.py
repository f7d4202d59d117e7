"""Reconcile expected and actual payouts, per historical run and per merchant."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of
from tillbook.functions.money import to_money, total
from tillbook.operators.attribution import sum_by_merchant
from tillbook.operators.carry import PayDay, payouts_over_days
from tillbook.operators.runs import SUCCESS

# Deduplication key for transactions. Nulls compare as equal.
_TRANSACTION_KEY = ["transaction_nr", "terminal_id", "card_id", "transaction_date"]


def first_successes(runs: DataFrame) -> list[datetime]:
    """Return the start time of each day's first successful run, in ascending order."""
    successful_runs = runs.filter(
        (F.col("outcome") == SUCCESS) & F.isnotnull("run_start")
    )
    first_starts = successful_runs.groupBy(day_of("run_start")).agg(F.min("run_start"))
    return sorted(start for _, start in first_starts.collect())


def recomputed_payouts(
    ledger: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    run_starts: Sequence[datetime],
    pay_days: Sequence[PayDay],
) -> DataFrame:
    """Recompute payouts for `run_starts`, one run per pay day, treating all rows as unsettled."""
    rows = ledger.withColumn("payable_from", _day_of_next_run(run_starts))
    return payouts_over_days(
        rows.filter("payable_from IS NOT NULL"), terminals, merchants, pay_days
    )


def compare_payouts(expected: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return expected and booked totals and a `verdict` per day and merchant in either input."""
    key = ["settle_date", "merchant_id"]
    combined = expected.select(
        *key, "total_amount", F.lit(False).alias("is_booked")
    ).union(
        settlements.filter("settle_date IS NOT NULL").select(
            *key, "total_amount", F.lit(True)
        )
    )
    is_booked = F.col("is_booked")
    amount = F.col("total_amount")
    totals = combined.groupBy(*key).agg(
        total(F.when(~is_booked, amount)).alias("expected_total"),
        F.count_if(is_booked).alias("booked_rows"),
        total(F.when(is_booked, amount)).alias("booked_total"),
        F.bool_and(is_booked).alias("is_unexpected"),
    )
    verdict = (
        F.when(F.col("booked_rows") == 0, "missed")
        .when(F.col("is_unexpected"), "not_due")
        .when(F.col("expected_total") == F.col("booked_total"), "matched")
        .otherwise("amount_differs")
    )
    return totals.withColumn("verdict", verdict).drop("is_unexpected")


def merchant_true_up(
    settled: DataFrame,
    feed: DataFrame,
    settlements: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
) -> DataFrame:
    """Return each merchant's total paid, total owed for its `settled` rows, and `adjustment`.

    Transactions are deduplicated. The amount owed comes from the earliest feed record, since the
    feed includes source amendments, falling back to the earliest settled record. A negative
    adjustment is an overpayment to recover.
    """
    record = F.expr(
        "struct(download_date IS NULL, download_date, transaction_amount IS NULL,"
        " transaction_amount AS amount) AS copy"
    )
    records = settled.select(
        *_TRANSACTION_KEY, record, F.lit(True).alias("is_stamped")
    ).union(feed.select(*_TRANSACTION_KEY, record, F.lit(False)))
    # Aggregate instead of joining, so any number of duplicates is reduced map-side.
    transactions = records.groupBy(*_TRANSACTION_KEY).agg(
        F.expr("sum(copy.amount) FILTER (WHERE is_stamped) AS stamped_total"),
        F.expr("min(copy) FILTER (WHERE is_stamped) AS first_stamped"),
        F.expr("min(copy) FILTER (WHERE NOT is_stamped) AS first_in_feed"),
    )
    sums = {
        "stamped_total": "stamped_total",
        "once_total": "first_stamped.amount",
        "owed_total": F.coalesce("first_in_feed", "first_stamped")["amount"],
    }
    known = merchants.select("merchant_id")
    owed = sum_by_merchant(
        transactions.dropna(subset="first_stamped"), terminals, known, sums=sums
    )
    paid = (
        settlements.filter("lodge_ref IS NOT NULL")
        .groupBy("merchant_id")
        .agg(F.sum("total_amount").alias("paid_total"))
        .join(known, "merchant_id", "left_semi")
    )
    money_cols = (to_money(name).alias(name) for name in ("paid_total", *sums))
    return (
        owed.join(paid, "merchant_id", "full")
        .select("merchant_id", *money_cols)
        .withColumn("adjustment", to_money(F.col("owed_total") - F.col("paid_total")))
    )


def _day_of_next_run(run_starts: Sequence[datetime]) -> Column:
    """Return the date of the first run at or after a row's download, using a day-indexed array."""
    if not run_starts:
        return F.lit(None).cast("date")
    first_day, next_runs = run_starts[0].date(), []
    for start in run_starts:
        next_runs += [start.isoformat()] * (
            (start.date() - first_day).days + 1 - len(next_runs)
        )
    next_run_by_day = F.split(F.lit(",".join(next_runs)), ",").cast(
        "array<timestamp_ntz>"
    )
    downloaded_at = F.col("download_date")
    offset = F.greatest(F.datediff(day_of("download_date"), F.lit(first_day)), F.lit(0))
    is_after_cutoff = (downloaded_at > F.get(next_run_by_day, offset)).cast("int")
    return F.get(next_run_by_day, offset + is_after_cutoff).cast("date")
