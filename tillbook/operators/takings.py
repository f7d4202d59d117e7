"""Merchant reports on transaction totals, payouts and settlement delays."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of, month_of, within_days
from tillbook.functions.money import to_money, total
from tillbook.operators.attribution import sum_by_merchant
from tillbook.operators.joins import lookup
from tillbook.operators.settle import unsettled_transactions
from tillbook.schemas import MONEY


def daily_merchant_totals(
    ledger: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Sum transactions by merchant and trading day. `day_total` is null if all amounts are null."""
    totals = sum_by_merchant(
        ledger.filter("transaction_date IS NOT NULL"),
        terminals,
        merchants.select("merchant_id"),
        by=[day_of("transaction_date").alias("trade_day")],
        sums={"day_total": "transaction_amount"},
    )
    return totals.withColumn("day_total", F.col("day_total").cast(MONEY))


def merchant_day_total(
    ledger: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    merchant_id: int,
    day: date,
) -> DataFrame:
    """Return a single row with the merchant's total for `day`, null if it has no transactions.

    Both settled and unsettled transactions are included.
    """
    merchant_filter = F.col("merchant_id") == F.lit(merchant_id)
    totals = daily_merchant_totals(
        ledger.filter(within_days("transaction_date", day, day)),
        terminals.filter(merchant_filter),
        merchants.filter(merchant_filter),
    )
    return totals.agg(
        F.lit(merchant_id).cast("bigint").alias("merchant_id"),
        F.max("day_total").alias("day_total"),
    )


def active_merchants(
    feed: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return the id and account title of each merchant with at least one feed row."""
    return sum_by_merchant(feed, terminals, merchants).select(
        "merchant_id", "account_title"
    )


def active_merchant_totals(
    feed: DataFrame,
    ledger: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    day: date,
) -> DataFrame:
    """Return each active merchant's total for `day`, null if it had no transactions that day."""
    day_rows = ledger.filter(within_days("transaction_date", day, day))
    totals = daily_merchant_totals(day_rows, terminals, merchants).select(
        "merchant_id", "day_total"
    )
    return active_merchants(feed, terminals, merchants).join(
        totals, "merchant_id", "left"
    )


def unsettled_ageing(
    ledger: DataFrame, terminals: DataFrame, merchants: DataFrame, as_of: date
) -> DataFrame:
    """Sum each merchant's unsettled amounts by age bucket.

    `earlier_months` is the portion dated before the month of `as_of`.
    """
    trade_day = day_of("transaction_date")
    age_days = F.datediff(F.lit(as_of), trade_day)
    buckets = {
        "days_0_7": age_days.between(0, 7),
        "days_8_30": age_days.between(8, 30),
        "days_over_30": age_days > 30,
        "undated": age_days.isNull() | (age_days < 0),
        "open_total": F.lit(True),
        "earlier_months": trade_day < as_of.replace(day=1),
    }
    totals = sum_by_merchant(
        unsettled_transactions(ledger),
        terminals,
        merchants,
        sums={
            name: F.when(cond, F.col("transaction_amount"))
            for name, cond in buckets.items()
        },
    )
    return totals.select(
        "merchant_id", *(to_money(name).alias(name) for name in buckets)
    )


def merchant_monthly_statement(
    ledger: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    settlements: DataFrame,
) -> DataFrame:
    """Return the opening balance, takings, payouts and closing balance per merchant and month."""
    monthly_takings = sum_by_merchant(
        ledger.filter("transaction_date IS NOT NULL"),
        terminals,
        merchants.select("merchant_id"),
        by=[month_of("transaction_date").alias("month_start")],
        sums={"takings": "transaction_amount"},
    )
    monthly_payouts = (
        settlements.filter("settle_date IS NOT NULL")
        .groupBy("merchant_id", month_of("settle_date").alias("month_start"))
        .agg(F.sum("total_amount").alias("paid"))
        .join(merchants, "merchant_id", "left_semi")
    )
    monthly_totals = (
        monthly_takings.unionByName(monthly_payouts, allowMissingColumns=True)
        .repartition("merchant_id")
        .groupBy("merchant_id", "month_start")
        .agg(total("takings").alias("takings"), total("paid").alias("paid"))
    )
    net_change = F.col("takings") - F.col("paid")
    closing = F.sum(net_change).over(
        Window.partitionBy("merchant_id").orderBy("month_start")
    )
    return monthly_totals.select(
        "merchant_id",
        "month_start",
        to_money(closing - net_change).alias("opening_balance"),
        "takings",
        "paid",
        to_money(closing).alias("closing_balance"),
    )


def remittance_advice(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Break down each payout into purchases and refunds by terminal and trading day."""
    settled = ledger.filter("lodge_ref IS NOT NULL")
    amount = F.col("transaction_amount")
    line_items = settled.groupBy(
        "lodge_ref", "terminal_id", day_of("transaction_date").alias("trade_day")
    ).agg(
        F.count("*").alias("row_count"),
        total(F.when(amount > 0, amount)).alias("purchases"),
        total(F.when(amount < 0, amount)).alias("refunds"),
    )
    payees = settlements.groupBy("lodge_ref").agg(
        F.min("merchant_id").alias("merchant_id")
    )
    return lookup(line_items, payees, "lodge_ref", "inner", sample_from=settled).select(
        "lodge_ref",
        "terminal_id",
        "trade_day",
        "merchant_id",
        "row_count",
        "purchases",
        "refunds",
        to_money(F.col("purchases") + F.col("refunds")).alias("net_amount"),
    )


def settlement_delay(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum delay in days from sale to payout.

    Percentiles come from a per-merchant histogram of delays with at most one bin per calendar
    day, which avoids sorting individual transactions.
    """
    payouts = (
        settlements.filter("settle_date IS NOT NULL")
        .groupBy("lodge_ref")
        .agg(F.min(F.struct("settle_date", "merchant_id")).alias("payout"))
        .select("lodge_ref", "payout.*")
    )
    delay_histogram = (
        ledger.filter("lodge_ref IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy("lodge_ref", day_of("transaction_date").alias("trade_day"))
        .agg(F.count("*").alias("sales"))
        .join(payouts, "lodge_ref")
        .groupBy("merchant_id", F.datediff("settle_date", "trade_day").alias("days"))
        .agg(F.sum("sales").alias("sales"))
    )
    window = Window.partitionBy("merchant_id").orderBy("days")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = delay_histogram.withColumns(
        {
            "reached": F.sum("sales").over(window),
            "overall": F.sum("sales").over(full_window),
        }
    )
    return cumulative_counts.groupBy("merchant_id").agg(
        F.sum("sales").alias("row_count"),
        F.expr("min(days) FILTER (WHERE reached * 100 >= overall * 50) AS median_days"),
        F.expr("min(days) FILTER (WHERE reached * 100 >= overall * 95) AS p95_days"),
        F.max("days").alias("max_days"),
    )
