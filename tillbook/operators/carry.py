"""Multi-day settlement in a single pass over the transactions.

A carried balance is a running sum that resets on payout, which a window frame cannot express.
Transactions are therefore aggregated per merchant and day, and each merchant's days are folded in
order. The folded array grows with the number of days, regardless of transaction volume.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of
from tillbook.functions.money import to_money, total
from tillbook.operators.attribution import per_terminal, sum_by_merchant
from tillbook.operators.joins import fits_broadcast, lookup
from tillbook.schemas import LEDGER, MONEY
from tillbook.sources.scratch import materialise


class PayDay(NamedTuple):
    """A day on which balances above `minimum` are paid. A `None` minimum disables payouts."""

    day: date
    minimum: Decimal | None


def payouts_over_days(
    unsettled: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    pay_days: Sequence[PayDay],
) -> DataFrame:
    """Compute payouts for successive pay days, carrying unpaid balances forward.

    A row of `unsettled` is eligible on or after its `payable_from` day.
    """
    daily_totals = sum_by_merchant(
        unsettled,
        terminals,
        merchants.selectExpr("merchant_id", "last_name AS merchant_name"),
        by=["payable_from"],
        sums={"amount": "transaction_amount"},
    )
    sales_event = _event(F.col("payable_from"), False, F.col("amount"))
    close_events = [
        _event(F.lit(day), True, F.lit(minimum)) for day, minimum in pay_days
    ]
    merchant_events = daily_totals.groupBy("merchant_id", "merchant_name").agg(
        F.sort_array(
            F.concat(F.collect_list(sales_event), F.array(*close_events))
        ).alias("events")
    )
    empty_payouts = F.array().cast(
        "array<struct<settle_date: date, total_amount: decimal(18,2)>>"
    )
    payouts = F.aggregate(
        "events",
        _account(F.lit(None), empty_payouts),
        _post,
        lambda account: account.payouts,
    )
    return merchant_events.select("merchant_id", "merchant_name", F.inline(payouts))


def assign_settlements_over_days(
    unsettled: DataFrame,
    terminals: DataFrame,
    settlements: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Set each row's `lodge_ref` to its merchant's first payout on or after `payable_from`.

    Rows whose `payable_from` is not in `days` stay unsettled.

    The lookup table has one row per terminal, mapping each day to its merchant's reference.
    Terminals of the same merchant repeat that map, which Parquet compresses to almost nothing, so
    the broadcast size is estimated from the terminals and the number of days instead.
    """
    merchant_window = Window.partitionBy("merchant_id").orderBy("settle_date")
    previous_settle_date = F.lag("settle_date").over(merchant_window)
    covered_days = F.filter(
        F.lit(list(days)),
        lambda day: (day <= F.col("settle_date"))
        & (F.col("_paid_before").isNull() | (day > F.col("_paid_before"))),
    )
    refs = settlements.withColumn("_paid_before", previous_settle_date).select(
        "merchant_id", "lodge_ref", F.explode(covered_days).alias("payable_from")
    )
    refs = refs.groupBy("merchant_id").agg(
        F.map_from_entries(F.collect_set(F.struct("payable_from", "lodge_ref"))).alias(
            "_refs"
        )
    )
    joined = lookup(
        unsettled.drop("lodge_ref"),
        per_terminal(refs, terminals),
        "terminal_id",
        may_broadcast=fits_broadcast(terminals, times=len(days)),
    )
    assigned = joined.withColumn("lodge_ref", F.try_element_at("_refs", "payable_from"))
    return assigned.select(*LEDGER.columns)


def minimum_what_if(
    ledger: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    minimums: Sequence[Decimal],
) -> DataFrame:
    """Simulate daily settlement of the full history, returning paid and held totals per minimum.

    `held_dollar_days` sums the positive balances left at the end of every calendar day.
    """
    daily_totals = sum_by_merchant(
        ledger.filter("download_date IS NOT NULL"),
        terminals,
        merchants.select("merchant_id"),
        by=[day_of("download_date").alias("day")],
        sums={"amount": "transaction_amount"},
    )
    daily_totals = materialise(daily_totals.drop("row_count"), "daily-takings")
    last_day = F.lit(daily_totals.agg(F.max("day")).head()[0]).cast("date")

    # A balance changes only on a day with transactions, or at the end of that day's month.
    balance_events = F.array(
        F.struct("day", to_money("amount").alias("amount")),
        F.struct(F.last_day("day").alias("day"), to_money(F.lit(0)).alias("amount")),
    )
    merchant_days = (
        daily_totals.repartition("merchant_id")
        .select("merchant_id", F.inline(balance_events))
        .filter(F.col("day") <= last_day)
        .groupBy("merchant_id", "day")
        .agg(total("amount").alias("amount"))
        .groupBy("merchant_id")
        .agg(F.sort_array(F.collect_list(F.struct("day", "amount"))).alias("days"))
    )

    minimum_col = F.explode(
        F.array(*(to_money(F.lit(value)) for value in dict.fromkeys(minimums)))
    )
    final_states = merchant_days.select("days", minimum_col.alias("minimum")).select(
        "minimum", _replay(F.col("days"), F.col("minimum")).alias("end")
    )
    totals = final_states.groupBy("minimum").agg(
        F.sum("end.payouts").alias("payouts"),
        F.sum("end.paid").alias("paid_total"),
        F.sum("end.balance").alias("left_total"),
        F.sum(_accrue_balance_days(F.col("end"), last_day + 1)).alias(
            "held_dollar_days"
        ),
    )
    all_minimums = ledger.sparkSession.range(1).select(minimum_col.alias("minimum"))
    return all_minimums.join(totals, "minimum", "left").select(
        "minimum",
        F.coalesce("payouts", F.lit(0)).alias("payouts"),
        *(
            to_money(name).alias(name)
            for name in ("paid_total", "left_total", "held_dollar_days")
        ),
    )


def _event(day: Column, closes_day: bool, amount: Column) -> Column:
    """Build a sales event, or a day-close event with the minimum as amount. Sales sort first."""
    return F.struct(
        day.alias("day"),
        F.lit(closes_day).alias("closes_day"),
        amount.cast(MONEY).alias("amount"),
    )


def _account(balance: Column, payouts: Column) -> Column:
    return F.struct(balance.cast(MONEY).alias("balance"), payouts.alias("payouts"))


def _post(account: Column, event: Column) -> Column:
    """Apply one event to the account. The balance is null while no amount is pending."""
    new_balance = F.coalesce(
        account.balance + event.amount, account.balance, event.amount
    )
    payout = F.struct(
        event.day.alias("settle_date"), account.balance.alias("total_amount")
    )
    settled_account = _account(F.lit(None), F.concat(account.payouts, F.array(payout)))
    return (
        F.when(~event.closes_day, _account(new_balance, account.payouts))
        .when(account.balance > event.amount, settled_account)
        .otherwise(account)
    )


def _replay(days: Column, minimum: Column) -> Column:
    """Simulate settlement over one merchant's `days` and return the final state."""

    def close_day(state: Column, entry: Column) -> Column:
        balance = state.balance + entry.amount
        is_paid = balance > F.when(entry.day == F.last_day(entry.day), 0).otherwise(
            minimum
        )
        return _tally(
            day=entry.day,
            payouts=state.payouts + is_paid.cast("bigint"),
            paid=F.when(is_paid, state.paid + balance).otherwise(state.paid),
            balance=F.when(is_paid, 0).otherwise(balance),
            held=_accrue_balance_days(state, entry.day),
        )

    zero = F.lit(0)
    initial_state = _tally(
        day=days[0].day, payouts=zero, paid=zero, balance=zero, held=zero
    )
    return F.aggregate(days, initial_state, close_day)


def _tally(day: Column, payouts: Column, **amounts: Column) -> Column:
    return F.struct(
        day.alias("day"),
        payouts.cast("bigint").alias("payouts"),
        *(amount.cast(MONEY).alias(name) for name, amount in amounts.items()),
    )


def _accrue_balance_days(state: Column, day: Column) -> Column:
    return state.held + F.greatest(state.balance, F.lit(0)) * F.datediff(day, state.day)
