"""Backfill missed daily runs, with the same result as running them sequentially."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of, start_of_day, timestamp_ntz_lit
from tillbook.operators import settle
from tillbook.operators.carry import PayDay
from tillbook.operators.ingest import new_transactions
from tillbook.operators.joins import lookup
from tillbook.operators.runs import succeeded_on
from tillbook.plans.counters import last_issued_given_max, last_issued
from tillbook.plans.loading import deduplicate_and_quarantine
from tillbook.plans.runs import Run, record_runs
from tillbook.plans.settlement import settle_multiple_days
from tillbook.schemas import FEED, LEDGER, PARAMETERS, RUNS, SETTLEMENTS
from tillbook.session import run_concurrently
from tillbook.settings import CLASSIC, Rules
from tillbook.sources.books import Books, Change
from tillbook.sources.scratch import materialise


def replay_settlement(
    books: Books,
    first_run: datetime,
    days: int,
    rules: Rules = CLASSIC,
    days_per_change: int = 31,
) -> DataFrame:
    """Load and settle for `days` consecutive days from `first_run`, and return all their payouts.

    Each run sees only the rows downloaded by its run time. Up to `days_per_change` runs are
    computed in one pass and committed atomically. If rerun after an interruption, the job resumes
    from the first uncommitted day.
    """
    checkpoint_key = f"replay:{first_run.isoformat()}"
    checkpoint = books.mark(checkpoint_key) or {
        "days_done": 0,
        "counter": last_issued(books, SETTLEMENTS),
    }
    run_times = [first_run + timedelta(days=offset) for offset in range(days)]
    for start in range(checkpoint["days_done"], days, days_per_change):
        batch = run_times[start : start + days_per_change]
        with books.change() as change:
            if start == 0:
                change.note(SETTLEMENTS, counter=checkpoint["counter"])
            _replay_runs(change, batch, rules)
            change.mark(checkpoint_key, {**checkpoint, "days_done": start + len(batch)})
    is_replayed_day = F.col("settle_date").isin([run_ts.date() for run_ts in run_times])
    return settle.issued_after(
        books.read(SETTLEMENTS).filter(is_replayed_day), checkpoint["counter"]
    )


def _replay_runs(change: Change, run_times: list[datetime], rules: Rules) -> None:
    new_rows, (runs, pay_days) = run_concurrently(
        change.draft.spark,
        lambda: _get_new_transactions(change, run_times, rules),
        lambda: _build_schedule(change.draft, run_times, rules),
    )
    settle_multiple_days(change, new_rows, pay_days)
    record_runs(change, runs)


def _build_schedule(
    books: Books, run_times: list[datetime], rules: Rules
) -> tuple[list[Run], list[PayDay]]:
    """Build each run's record and payout minimum. Days that are already settled get no payouts."""
    is_success = succeeded_on(run_times[0].date(), run_times[-1].date())
    agg_exprs = F.max("run_id"), F.collect_set(F.when(is_success, day_of("run_end")))
    max_run_id, settled_days = books.read(RUNS).agg(*agg_exprs).head()
    daily_minimum = settle.daily_minimum(books.read(PARAMETERS))

    runs, pay_days = [], []
    for run_id, run_ts in enumerate(
        run_times, start=last_issued_given_max(books, RUNS, max_run_id) + 1
    ):
        run, day = Run(run_id, run_ts), run_ts.date()
        if day in settled_days:
            runs.append(run.refused())
            pay_days.append(PayDay(day, None))
        else:
            runs.append(run.succeeded(run_ts))
            is_waived = settle.is_minimum_waived(run_ts, rules)
            pay_days.append(
                PayDay(day, settle.NO_MINIMUM if is_waived else daily_minimum)
            )
    return runs, pay_days


def _get_new_transactions(
    change: Change, run_times: list[datetime], rules: Rules
) -> DataFrame:
    """Return the rows these runs load, with each row's load date as `payable_from`."""
    feed, ledger = change.draft.read_all(FEED, LEDGER)
    download_date = F.col("download_date")
    visible_feed = feed.filter(
        download_date.isNull() | (download_date <= timestamp_ntz_lit(run_times[-1]))
    )
    first_seen = _first_run_day(run_times[0])
    new_rows = materialise(new_transactions(visible_feed, ledger), "unseen")

    # A transaction number is loaded by the first run that sees it. Later runs skip it.
    redelivered_numbers = (
        new_rows.filter("transaction_nr IS NOT NULL")
        .groupBy("transaction_nr")
        .agg(F.min(first_seen).alias("load_day"), F.max(first_seen).alias("last_seen"))
        .filter("load_day < last_seen")
    )
    candidates = (
        lookup(
            new_rows,
            materialise(redelivered_numbers, "repeated-numbers"),
            "transaction_nr",
        )
        .filter(F.col("load_day").isNull() | (first_seen == F.col("load_day")))
        .select(*FEED.columns)
    )
    if rules.load_once:
        candidates = materialise(candidates, "arrivals")
        return deduplicate_and_quarantine(change, candidates).withColumn(
            "payable_from", first_seen
        )
    remaining_run_days = F.sequence(first_seen, F.lit(run_times[-1].date()))
    load_days = F.when(F.col("transaction_nr").isNull(), remaining_run_days).otherwise(
        F.array(first_seen)
    )
    return candidates.withColumn("payable_from", F.explode(load_days))


def _first_run_day(first_run: datetime) -> Column:
    """Return the date of the first run at or after a row's download (`first_run` if undated)."""
    cutoff_offset = (
        first_run - start_of_day(first_run.date()) + timedelta(microseconds=1)
    )
    previous_run_day = (F.col("download_date") - F.lit(cutoff_offset)).cast("date")
    return F.greatest(previous_run_day + 1, F.lit(first_run.date()))
