"""Streaming ingestion that loads each new transaction number into the ledger exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.ingest import deduplicate_by_number, new_transactions
from tillbook.schemas import LOAD_QUARANTINE
from tillbook.sources.books import STREAMED_LEDGER, Books, Change
from tillbook.sources.scratch import materialise
from tillbook.streaming.feed import start_stream


def stream_ingest(
    books: Books, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge incoming rows into the ledger, and quarantine those with a null transaction number.

    Deduplicates by transaction number, keeping the earliest download regardless of arrival order.
    """
    return start_stream(books, "ingest", feed, _load_batch, interval)


def merge_into_ledger(
    change: Change, transactions_df: DataFrame, order_cols: list[str]
) -> None:
    """Upsert new transactions into the ledger, keeping the first row per number by `order_cols`.

    A streamed row can be replaced until a settlement run moves it out of the streamed ledger.
    Rows loaded any other way are never updated.
    """
    books = change.draft
    candidates_df = materialise(
        new_transactions(transactions_df, books.fixed_ledger()), "contenders"
    )
    if books.has(STREAMED_LEDGER):
        incoming_df = materialise(
            deduplicate_by_number(candidates_df, order_cols), "challengers"
        )
        existing_df = books.read_matching(
            STREAMED_LEDGER, incoming_df.select("transaction_nr")
        )
        candidates_df = incoming_df.unionByName(
            materialise(existing_df.drop("lodge_ref"), "holders")
        )
    change.upsert(STREAMED_LEDGER, deduplicate_by_number(candidates_df, order_cols))


def _load_batch(change: Change, batch_df: DataFrame) -> None:
    invalid_df = batch_df.filter("transaction_nr IS NULL")
    change.append(LOAD_QUARANTINE, invalid_df.withColumn("reason", F.lit("no_number")))
    merge_into_ledger(
        change, batch_df.filter("transaction_nr IS NOT NULL"), ["download_date"]
    )
