"""Jobs that pay merchants.

Each job sums unsettled rows, stamps the same rows with a lodgement reference, and commits payouts
and ledger updates atomically. A job interrupted at any point can be rerun without paying twice.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.functions.banking import LONG_COUNTER, SHORT_COUNTER
from tillbook.operators import settle
from tillbook.operators.carry import (
    PayDay,
    payouts_over_days,
    assign_settlements_over_days,
)
from tillbook.plans.counters import last_issued
from tillbook.plans.loading import CAUGHT_UP, load_feed, record_unchecked_loads
from tillbook.plans.runs import Run, begin_run, mark_run_successful
from tillbook.schemas import LEDGER, MERCHANTS, PARAMETERS, SETTLEMENTS, TERMINALS
from tillbook.session import run_concurrently
from tillbook.settings import CLASSIC, Rules
from tillbook.sources.books import Books, Change
from tillbook.sources.scratch import materialise
from tillbook.sources.tables import scan_table

MONTH_TO_DATE_MINIMUM = Decimal("7.75")


class Paid(NamedTuple):
    """A job's output: the new settlements and the ledger rows stamped with their references."""

    settlements: DataFrame
    stamped: DataFrame

    def with_stamped_totals(self) -> DataFrame:
        return settle.with_stamped_totals(self.settlements, self.stamped)


def daily_settlement(
    books: Books,
    run_ts: datetime,
    rules: Rules = CLASSIC,
    end_ts: datetime | None = None,
) -> Paid:
    """Load the feed, then settle. The feed is loaded even if the day is already settled."""
    load_feed(books, rules)
    return settle_transactions(books, run_ts, rules, end_ts=end_ts)


def settle_transactions(
    books: Books,
    run_ts: datetime,
    rules: Rules = CLASSIC,
    approve: Callable[[Paid], None] | None = None,
    end_ts: datetime | None = None,
) -> Paid:
    """Pay every merchant whose unsettled total exceeds the minimum, at most once a day.

    `approve` is a pre-commit callback that receives the written payouts, e.g. to check available
    funds. If it raises, nothing is committed and the run stays recorded as unfinished.
    The run's recorded end time is `end_ts` (default `run_ts`); further runs that day are refused.
    """
    run = begin_run(books, run_ts)
    with books.change() as change:
        result = complete_run(change, run, rules, end_ts)
        if run and approve:
            approve(result)
    return result


def complete_run(
    change: Change, run: Run | None, rules: Rules, end_ts: datetime | None = None
) -> Paid:
    """Write the payouts for a run from `begin_run` and mark it successful. No-op if refused."""
    books = change.draft
    if run is None:
        return Paid(
            scan_table(books.spark, SETTLEMENTS), scan_table(books.spark, LEDGER)
        )
    minimum = settle.effective_minimum(books.read(PARAMETERS), run.run_start, rules)
    result, _ = run_concurrently(
        books.spark,
        lambda: pay_due_merchants(change, run.run_start.date(), minimum),
        lambda: mark_run_successful(change, run, end_ts or run.run_start),
    )
    return result


def month_to_date_settlement(
    books: Books,
    run_ts: datetime,
    rules: Rules = CLASSIC,
    minimum: Decimal = MONTH_TO_DATE_MINIMUM,
) -> Paid:
    """Load the feed, then settle the current month only, using long-format references.

    There is no run record, once-a-day guard or month-end waiver, and earlier months stay unpaid.
    """
    load_feed(books, rules)
    with books.change() as change:
        eligible = settle.since_month_start(run_ts)
        return pay_due_merchants(change, run_ts.date(), minimum, eligible, LONG_COUNTER)


def pay_due_merchants(
    change: Change,
    day: date,
    minimum: Decimal | None,
    eligible: Column | None = None,
    counter_width: int = SHORT_COUNTER,
) -> Paid:
    """Write the payouts for balances above `minimum`, optionally filtering rows by `eligible`."""
    books = change.draft
    terminals, merchants = books.read_all(TERMINALS, MERCHANTS)
    unsettled = books.open_ledger()
    eligible_rows = unsettled if eligible is None else unsettled.filter(eligible)
    due_totals = settle.settlement_totals(eligible_rows, terminals, merchants, minimum)
    settlements = _append_payouts(
        change, settle.with_settle_date(due_totals, day), counter_width
    )
    stamped = settle.mark_transactions_settled(
        unsettled, terminals, settlements, eligible
    )
    return Paid(settlements, _write_stamped_rows(change, stamped))


def settle_multiple_days(
    change: Change, new_rows: DataFrame, pay_days: Sequence[PayDay]
) -> None:
    """Load `new_rows`, each on its `payable_from` day, and settle on each of `pay_days` in order.

    Existing unsettled ledger rows are payable from the first of those days. If card history is
    maintained, the next fraud check only needs to process `new_rows`.
    """
    books = change.draft
    unchecked_loads = books.notes(LEDGER).get("unchecked_loads")
    terminals, merchants = books.read_all(TERMINALS, MERCHANTS)
    days = [pay_day.day for pay_day in pay_days]
    unsettled = (
        books.open_ledger()
        .withColumn("payable_from", F.lit(days[0]))
        .unionByName(new_rows, allowMissingColumns=True)
    )
    payouts = payouts_over_days(unsettled, terminals, merchants, pay_days)
    settlements = _append_payouts(change, payouts)
    change.replace_unsettled(
        assign_settlements_over_days(unsettled, terminals, settlements, days)
    )
    if unchecked_loads is not None:
        record_unchecked_loads(
            change,
            unchecked_loads,
            change.replace(CAUGHT_UP, new_rows.drop("payable_from")),
        )


def finish_pending_settlements(books: Books, day: date) -> Paid:
    """Assign a date and reference to unreferenced settlements, and stamp their merchants' rows.

    Booked amounts are not recalculated. All of a merchant's unsettled rows get its first new
    reference, so compare `stamped_total` with the amount before sending the payment.
    """
    terminals, merchants = books.read_all(TERMINALS, MERCHANTS)
    settle.require_unique_ids(terminals, merchants)
    pending = settle.with_settle_date(
        settle.pending_settlements(books.read(SETTLEMENTS)), day
    )
    numbered = settle.assign_lodge_refs(pending, last_issued(books, SETTLEMENTS))
    with books.change() as change:
        change.replace(
            SETTLEMENTS,
            books.read(SETTLEMENTS, verbatim=True).filter("lodge_ref != ''"),
        )
        settlements = change.append(SETTLEMENTS, numbered)
        first_refs = (
            settlements.groupBy("merchant_id")
            .agg(F.min("lodge_ref").alias("lodge_ref"))
            .join(merchants, "merchant_id", "left_semi")
        )
        stamped = settle.mark_transactions_settled(
            books.open_ledger(), terminals, first_refs
        )
        return Paid(settlements, _write_stamped_rows(change, stamped))


def _append_payouts(
    change: Change, payouts: DataFrame, counter_width: int = SHORT_COUNTER
) -> DataFrame:
    """Assign the next references to dated payouts and append them to the settlements table."""
    books, observation = change.draft, Observation()
    _, last_counter, staged_payouts = run_concurrently(
        books.spark,
        lambda: settle.require_unique_ids(*books.read_all(TERMINALS, MERCHANTS)),
        lambda: last_issued(books, SETTLEMENTS),
        lambda: materialise(
            payouts.observe(observation, F.count("*").alias("rows")), "payouts"
        ),
    )
    payout_count = observation.get["rows"]
    numbered = settle.assign_lodge_refs(
        staged_payouts, last_counter, counter_width, payout_count
    )
    settlements = change.append(SETTLEMENTS, numbered)
    change.note(SETTLEMENTS, counter=last_counter + payout_count)
    return settlements


def _write_stamped_rows(change: Change, updated_rows: DataFrame) -> DataFrame:
    """Replace the unsettled rows with `updated_rows` and return those that now have a reference."""
    # The set of transactions is unchanged, so the ledger's metadata is still valid.
    metadata = change.draft.notes(LEDGER)
    stored_rows = change.replace_unsettled(updated_rows)
    change.note(LEDGER, **metadata)
    return stored_rows.filter("lodge_ref IS NOT NULL")
