"""Settlement steps: find the merchants due a payout, assign references and mark rows as settled."""

from datetime import date, datetime, time
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import MasterDataError
from tillbook.functions.banking import (
    SHORT_COUNTER,
    format_lodge_ref,
    parse_lodge_counter,
)
from tillbook.functions.dates import is_month_end, start_of_day, timestamp_ntz_lit
from tillbook.functions.money import to_money, total
from tillbook.operators.attribution import per_terminal, sum_by_merchant
from tillbook.operators.joins import fits_broadcast, lookup
from tillbook.operators.ordered import with_row_numbers
from tillbook.schemas import LEDGER, MONEY
from tillbook.settings import CLASSIC, Rules

MINIMUM_PARAMETER = "DMIN"
NO_MINIMUM = Decimal(0)


def unsettled_transactions(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows not yet covered by a payout, regardless of date."""
    return ledger.filter("lodge_ref IS NULL")


def pending_settlements(settlements: DataFrame) -> DataFrame:
    """Return the settlements that have no lodgement reference yet."""
    return settlements.filter("lodge_ref IS NULL")


def since_month_start(run_ts: datetime) -> Column:
    """Return a predicate for rows dated from the first of the run's month, with no upper bound."""
    return F.col("transaction_date") >= timestamp_ntz_lit(
        start_of_day(run_ts.date().replace(day=1))
    )


def month_to_date(ledger: DataFrame, run_ts: datetime) -> DataFrame:
    """Return the ledger rows dated on or after the first of the run's month."""
    return ledger.filter(since_month_start(run_ts))


def daily_minimum(parameters: DataFrame) -> Decimal | None:
    """Return the threshold a balance must exceed to be paid. `None` means no merchant is paid."""
    matches = parameters.filter(F.col("parameter_id") == MINIMUM_PARAMETER).take(2)
    if len(matches) != 1:
        reason = "repeated" if matches else "missing"
        raise MasterDataError(f"parameter {MINIMUM_PARAMETER} is {reason}")
    return matches[0].parameter_value


def is_minimum_waived(run_ts: datetime, rules: Rules = CLASSIC) -> bool:
    """Return whether the month-end waiver applies, so the run pays every positive balance."""
    return is_month_end(run_ts.date()) and (
        rules.waive_all_day or run_ts.time() == time.min
    )


def effective_minimum(
    parameters: DataFrame, run_ts: datetime, rules: Rules = CLASSIC
) -> Decimal | None:
    """Return the run's payout minimum. If it is waived, return 0 without reading `parameters`."""
    return NO_MINIMUM if is_minimum_waived(run_ts, rules) else daily_minimum(parameters)


def is_due(balance: Column, minimum: Decimal | None) -> Column:
    """Return whether `balance` is strictly above `minimum`. The result is never null."""
    return F.coalesce(balance > F.lit(minimum).cast(MONEY), F.lit(False))


def require_unique_ids(terminals: DataFrame, merchants: DataFrame) -> None:
    """Raise on a duplicate terminal or merchant id, which would multiply a payout."""
    ids = terminals.selectExpr("'terminal' AS kind", "terminal_id AS id").unionByName(
        merchants.selectExpr("'merchant' AS kind", "CAST(merchant_id AS STRING) AS id")
    )
    duplicate = (
        ids.groupBy("kind", "id")
        .agg(F.count("id").alias("rows"))
        .filter("rows > 1")
        .head()
    )
    if duplicate:
        raise MasterDataError(
            f"{duplicate.kind} {duplicate.id} is listed {duplicate.rows} times"
        )


def merchant_balances(
    ledger: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Sum unsettled transactions by merchant. `balance` is null if all amounts are null."""
    return sum_by_merchant(
        unsettled_transactions(ledger),
        terminals,
        merchants.selectExpr("merchant_id", "last_name AS merchant_name"),
        sums={"balance": "transaction_amount"},
        minima={"oldest_transaction": "transaction_date"},
    )


def settlement_totals(
    ledger: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    minimum: Decimal | None,
) -> DataFrame:
    """Return the merchants whose unsettled total, net of refunds, exceeds `minimum`."""
    return (
        merchant_balances(ledger, terminals, merchants)
        .filter(is_due(F.col("balance"), minimum))
        .select(
            "merchant_id", "merchant_name", to_money("balance").alias("total_amount")
        )
    )


def carried_forward(
    ledger: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    minimum: Decimal | None,
) -> DataFrame:
    """Return the balances at or below `minimum`, which carry forward unsettled to the next run."""
    return (
        merchant_balances(ledger, terminals, merchants)
        .select(
            "merchant_id",
            "merchant_name",
            F.col("row_count").alias("open_rows"),
            to_money("balance").alias("open_total"),
            "oldest_transaction",
        )
        .filter(~is_due(F.col("open_total"), minimum))
    )


def issued_after(settlements: DataFrame, counter: int) -> DataFrame:
    """Return the settlements whose lodgement reference counter is greater than `counter`."""
    return settlements.filter(parse_lodge_counter(F.col("lodge_ref")) > counter)


def assign_lodge_refs(
    payouts: DataFrame,
    last_counter: int,
    width: int = SHORT_COUNTER,
    row_count: int | None = None,
) -> DataFrame:
    """Assign consecutive lodgement references to payouts, ordered by date, merchant and amount.

    `payouts` is read more than once, so it should be a scan or a materialised DataFrame. If it
    is materialised, its `row_count` may be passed.
    """
    order_by = ["settle_date", "merchant_id", "total_amount", "merchant_name"]
    numbered = with_row_numbers(
        payouts.select(*order_by), order_by, "_position", stored_rows=row_count
    )
    lodge_ref = format_lodge_ref(
        F.col("settle_date"), F.col("_position") + last_counter, width
    )
    return numbered.select(
        "settle_date",
        "merchant_id",
        "merchant_name",
        lodge_ref.alias("lodge_ref"),
        "total_amount",
    )


def with_settle_date(payouts: DataFrame, day: date) -> DataFrame:
    """Set `settle_date` to `day` on every payout."""
    return payouts.withColumn("settle_date", F.lit(day))


def mark_transactions_settled(
    ledger: DataFrame,
    terminals: DataFrame,
    new_settlements: DataFrame,
    eligible: Column | None = None,
) -> DataFrame:
    """Set each merchant's single new reference on its unsettled rows, or only the `eligible` ones.

    All ledger rows are returned, and existing references are preserved.
    """
    new_refs = new_settlements.selectExpr("merchant_id", "lodge_ref AS _new_ref")
    new_ref = (
        F.col("_new_ref") if eligible is None else F.when(eligible, F.col("_new_ref"))
    )
    if fits_broadcast(terminals):
        # Safe to broadcast: one reference per merchant gives at most one row per terminal.
        terminal_refs = F.broadcast(
            terminals.join(new_refs, "merchant_id").drop("merchant_id")
        )
        joined = ledger.join(terminal_refs, "terminal_id", "left")
    else:
        joined = lookup(ledger, per_terminal(new_refs, terminals), "terminal_id")
    return joined.withColumn("lodge_ref", F.coalesce("lodge_ref", new_ref)).select(
        *LEDGER.columns
    )


def with_stamped_totals(settlements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each reference's ledger row count (`stamped_rows`) and total amount (`stamped_total`)."""
    ledger_totals = ledger.groupBy("lodge_ref").agg(
        F.count("*").alias("_rows"), total("transaction_amount").alias("_total")
    )
    return settlements.join(ledger_totals, "lodge_ref", "left").select(
        *settlements.columns,
        F.coalesce("_rows", F.lit(0)).alias("stamped_rows"),
        to_money("_total").alias("stamped_total"),
    )
