"""Queries that run a stream over all available feed data and return its output table.

`files_per_batch` limits the number of feed files processed in each micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.settle import issued_after
from tillbook.plans.counters import last_issued
from tillbook.schemas import SETTLEMENTS
from tillbook.session import build_stateful_session
from tillbook.sources.books import STREAMED_LEDGER, Books
from tillbook.streaming import alerts, balances, faults, ingest, settlement, takings
from tillbook.streaming.feed import read_feed_stream


def stream_ingest(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the rows appended to the ledger, deduplicated by transaction number."""
    return _run_stream_to_completion(
        spark, data_dir, ingest.stream_ingest, files_per_batch
    ).read(STREAMED_LEDGER)


def stream_daily_settlement(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the payouts for each download day, settling the last day after the stream ends."""
    counter_before = last_issued(Books.open(spark, data_dir), SETTLEMENTS)
    books = _run_stream_to_completion(
        spark, data_dir, settlement.stream_settlement, files_per_batch
    )
    settlement.close_open_day(books)
    return issued_after(books.read(SETTLEMENTS), counter_before).drop("merchant_name")


def stream_merchant_day_totals(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Aggregate deduplicated transactions into revenue by merchant and trading day."""
    books = _run_stream_to_completion(
        spark, data_dir, takings.stream_merchant_day_totals, files_per_batch
    )
    return books.read(takings.MERCHANT_DAY_TOTALS)


def stream_balance_breaks(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the balance continuity alerts not resolved by a late-arriving transaction."""
    books = _run_stream_to_completion(
        spark, data_dir, alerts.stream_balance_breaks, files_per_batch
    )
    return books.read(alerts.BALANCE_ALERTS)


def stream_arithmetic_alerts(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return alerts, with merchant details, for rows where old balance - amount != new balance."""
    books = _run_stream_to_completion(
        spark, data_dir, alerts.stream_arithmetic_alerts, files_per_batch
    )
    return books.read(alerts.ARITHMETIC_ALERTS)


def stream_card_balances(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Return the latest known balance for each card."""
    session = build_stateful_session(spark, state_partitions)
    books = _run_stream_to_completion(
        session, data_dir, balances.stream_card_balances, files_per_batch
    )
    return Books.open(spark, books.root).read(balances.CARD_BALANCES)


def stream_terminal_errors(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Sessionize each terminal's errors and return the sessions with their transaction totals."""
    books = _run_stream_to_completion(
        spark, data_dir, faults.stream_terminal_errors, files_per_batch
    )
    return books.read(faults.FAULT_EPISODES)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[Books, DataFrame], StreamingQuery],
    files_per_batch: int | None,
) -> Books:
    books = Books.open(spark, data_dir).fork()
    start_query(books, read_feed_stream(books, files_per_batch)).awaitTermination()
    return books
