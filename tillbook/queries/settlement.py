"""Queries for the merchant settlement jobs and their individual steps."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators import carry, reconcile, settle
from tillbook.plans import close, replay, settlement
from tillbook.plans.counters import last_issued
from tillbook.queries import defaults
from tillbook.schemas import (
    LEDGER,
    MERCHANTS,
    MONEY,
    PARAMETERS,
    RUNS,
    SETTLEMENTS,
    TERMINALS,
)
from tillbook.settings import CLASSIC, DEFAULT_SETTINGS, Rules, Settings
from tillbook.sources.books import Books


def daily_settlement(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = defaults.EVENING_RUN,
    rules: Rules = CLASSIC,
) -> DataFrame:
    """Load the feed, settle each balance above the minimum and return the payouts."""
    books = Books.open(spark, data_dir).fork()
    return settlement.daily_settlement(books, run_ts, rules).settlements


def month_end_settlement(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = defaults.MONTH_END_RUN,
    rules: Rules = CLASSIC,
) -> DataFrame:
    """Return the daily job's payouts at month end, when every positive balance is settled."""
    return daily_settlement(spark, data_dir, run_ts, rules)


def record_run(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = defaults.EVENING_RUN,
    end_ts: datetime | None = None,
) -> DataFrame:
    """Run the daily job and return its run record with ledger row and payout counts."""
    books = Books.open(spark, data_dir).fork()
    result = settlement.daily_settlement(books, run_ts, end_ts=end_ts)
    run_record = books.read(RUNS).filter(F.col("run_id") == last_issued(books, RUNS))
    return run_record.withColumns(
        {
            "ledger_rows": books.read(LEDGER).agg(F.count("*")).scalar(),
            "payouts": result.settlements.agg(F.count("*")).scalar(),
        }
    )


def reject_repeat_run(
    spark: SparkSession, data_dir: str, run_ts: datetime = defaults.REPEAT_RUN
) -> DataFrame:
    """Return the record of a rerun on a settled day, which loads the feed but makes no payouts."""
    return record_run(spark, data_dir, run_ts)


def settle_transactions(
    spark: SparkSession, data_dir: str, run_ts: datetime = defaults.RUN_AFTER_LOAD
) -> DataFrame:
    """Settle the transactions already loaded and return the full ledger."""
    books = Books.open(spark, data_dir).fork()
    settlement.settle_transactions(books, run_ts)
    return books.read(LEDGER)


def month_to_date_settlement(
    spark: SparkSession, data_dir: str, run_ts: datetime = defaults.EVENING_RUN
) -> DataFrame:
    """Settle only the current month and return each payout with its settled row count."""
    result = settlement.month_to_date_settlement(
        Books.open(spark, data_dir).fork(), run_ts
    )
    return result.with_stamped_totals().drop("stamped_total")


def assign_lodge_refs(
    spark: SparkSession, data_dir: str, day: date = defaults.LOAD_DAY
) -> DataFrame:
    """Assign dates and references to pending settlements; return them with settled row totals."""
    books = Books.open(spark, data_dir).fork()
    return settlement.finish_pending_settlements(books, day).with_stamped_totals()


def end_of_day_close(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = defaults.EVENING_RUN,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a day's load, settlement, document generation and fraud checks; return control totals."""
    books = Books.open(spark, data_dir).fork()
    return close.end_of_day_close(books, run_ts, f"{books.root}/documents", settings)


def settlement_replay(
    spark: SparkSession,
    data_dir: str,
    first_run_ts: datetime = defaults.FIRST_MISSED_RUN,
    num_days: int = defaults.MISSED_DAYS,
) -> DataFrame:
    """Backfill missed daily runs in date order and return the payouts."""
    return replay.replay_settlement(
        Books.open(spark, data_dir).fork(), first_run_ts, num_days
    )


def minimum_what_if(
    spark: SparkSession,
    data_dir: str,
    minimums: Sequence[Decimal] = defaults.WHAT_IF_MINIMUMS,
) -> DataFrame:
    """Simulate payouts and withheld amounts over the full history for each of `minimums`."""
    tables = Books.open(spark, data_dir).read_all(LEDGER, TERMINALS, MERCHANTS)
    return carry.minimum_what_if(*tables, minimums)


def unsettled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows that have not been settled."""
    return Books.open(spark, data_dir).open_ledger()


def month_to_date(
    spark: SparkSession, data_dir: str, run_ts: datetime = defaults.RUN_AFTER_LOAD
) -> DataFrame:
    """Return the ledger rows dated on or after the first day of the run's month."""
    return settle.month_to_date(Books.open(spark, data_dir).read(LEDGER), run_ts)


def daily_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard payout minimum with the payout count and total currently due under it."""
    books = Books.open(spark, data_dir)
    return _summarize_funding(books, settle.daily_minimum(books.read(PARAMETERS)))


def effective_minimum(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = defaults.MONTH_END_RUN,
    rules: Rules = CLASSIC,
) -> DataFrame:
    """Return a run's payout minimum (waived at month end) with the payout count and total due."""
    books = Books.open(spark, data_dir)
    return _summarize_funding(
        books, settle.effective_minimum(books.read(PARAMETERS), run_ts, rules)
    )


def settlement_totals(
    spark: SparkSession, data_dir: str, run_ts: datetime = defaults.RUN_AFTER_LOAD
) -> DataFrame:
    """Return the merchants whose balance exceeds the minimum in effect at `run_ts`."""
    books = Books.open(spark, data_dir)
    return _get_due_payouts(
        books, settle.effective_minimum(books.read(PARAMETERS), run_ts)
    )


def carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances at or below the minimum, which carry forward to the next run."""
    books = Books.open(spark, data_dir)
    minimum = settle.daily_minimum(books.read(PARAMETERS))
    lookup_tables = books.read_all(TERMINALS, MERCHANTS)
    return settle.carried_forward(books.open_ledger(), *lookup_tables, minimum)


def stamp_transactions(
    spark: SparkSession, data_dir: str, run_ts: datetime = defaults.RUN_AFTER_LOAD
) -> DataFrame:
    """Run settlement and return only the newly settled rows with their lodgement references."""
    return settlement.settle_transactions(
        Books.open(spark, data_dir).fork(), run_ts
    ).stamped


def pending_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile settlements with no lodgement reference against unsettled merchant balances."""
    books = Books.open(spark, data_dir)
    return reconcile.pending_against_open(
        books.read(SETTLEMENTS), books.open_ledger(), books.read(TERMINALS)
    )


def _get_due_payouts(books: Books, minimum: Decimal | None) -> DataFrame:
    lookup_tables = books.read_all(TERMINALS, MERCHANTS)
    return settle.settlement_totals(books.open_ledger(), *lookup_tables, minimum)


def _summarize_funding(books: Books, minimum: Decimal | None) -> DataFrame:
    return _get_due_payouts(books, minimum).agg(
        F.lit(minimum).cast(MONEY).alias("minimum"),
        F.count("*").alias("payouts"),
        total("total_amount").alias("total_amount"),
    )
