"""Streaming settlement: accumulate balances as downloads arrive and pay them when their day closes.

Balances are the unsettled ledger rows. Payouts are recorded and stamped the same way as in the
daily job, so every report and reconciliation applies unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import (
    day_of,
    is_month_end,
    start_of_day,
    timestamp_ntz_lit,
)
from tillbook.operators.carry import PayDay
from tillbook.operators.settle import NO_MINIMUM, daily_minimum
from tillbook.plans.settlement import settle_multiple_days
from tillbook.schemas import BIGINT, FEED, PARAMETERS, TEXT, Table, build_schema
from tillbook.sources.books import STREAMED_LEDGER, Books, Change
from tillbook.streaming.feed import start_stream
from tillbook.streaming.ingest import merge_into_ledger

SETTLED_FILES = Table(
    "settled_files", build_schema(file=TEXT, modified=BIGINT), key=("file",)
)

_LAST_CLOSED_DAY = "stream:settlement:last_closed_day"
_IS_ELIGIBLE = "download_date IS NOT NULL AND transaction_nr IS NOT NULL"
_FILE_PATH_COLUMN = "_metadata.file_path"
_FILE_MODIFIED_COLUMN = "_metadata.file_modification_time"


def stream_settlement(
    books: Books, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Ingest the feed, deduplicated by transaction number, and settle download days as they close.

    A day closes once a later day appears and no unprocessed file has rows for that day or earlier,
    so payouts do not depend on the order of unprocessed files or the micro-batch size. A row that
    arrives after its day has closed is settled with the next day that closes. The latest day stays
    open until `close_open_day` is called.
    """
    with_metadata = feed.selectExpr(
        "*",
        f"{_FILE_PATH_COLUMN} AS file",
        f"unix_micros({_FILE_MODIFIED_COLUMN}) AS modified",
    )
    return start_stream(
        books,
        "settlement",
        with_metadata.filter(_IS_ELIGIBLE),
        _settle_closed_days,
        interval,
    )


def close_open_day(books: Books) -> None:
    """Settle any download days still open after the stream has stopped, in date order."""
    if open_days := _get_open_days(books):
        with books.change() as change:
            _close_days(change, open_days)


def _settle_closed_days(change: Change, batch: DataFrame) -> None:
    dedup_order = ["download_date", "terminal_id", "transaction_amount"]
    merge_into_ledger(change, batch.select(*FEED.columns), dedup_order)
    batch_files = batch.select(*SETTLED_FILES.columns).distinct()
    change.upsert(SETTLED_FILES, batch_files)
    open_days = _get_open_days(change.draft)
    if len(open_days) > 1:
        first_open_day = _get_first_unprocessed_day(
            change.draft, batch_files, before=open_days[-1].day
        )
        if days_to_close := [
            pay_day for pay_day in open_days if pay_day.day < first_open_day
        ]:
            _close_days(change, days_to_close)


def _get_first_unprocessed_day(
    books: Books, batch_files: DataFrame, before: date
) -> date:
    """Return the earliest download day in unprocessed files, or `before` if none is earlier.

    Spark processes the oldest files first, so files older than the batch's newest are pruned.
    """
    max_modified_time = F.timestamp_micros(
        F.lit(batch_files.agg(F.max("modified")).head()[0] or 0)
    )
    first_day_per_file = (
        books.read(FEED, verbatim=True)
        .filter(
            (F.col(_FILE_MODIFIED_COLUMN) >= max_modified_time) & F.expr(_IS_ELIGIBLE)
        )
        .filter(F.col("download_date") < timestamp_ntz_lit(start_of_day(before)))
        .groupBy(F.col(_FILE_PATH_COLUMN).alias("file"))
        .agg(F.min(day_of("download_date")).alias("day"))
    )
    unprocessed_files = first_day_per_file.join(
        books.read(SETTLED_FILES), "file", "left_anti"
    )
    return unprocessed_files.agg(F.min("day")).head()[0] or before


def _close_days(change: Change, days_to_close: list[PayDay]) -> None:
    streamed_ledger = change.draft.read(STREAMED_LEDGER)
    payable_from = F.greatest(day_of("download_date"), F.lit(days_to_close[0].day))
    stays_open = payable_from > days_to_close[-1].day
    payable_rows = streamed_ledger.filter(~stays_open).withColumn(
        "payable_from", payable_from
    )

    change.clear(STREAMED_LEDGER)
    settle_multiple_days(change, payable_rows, days_to_close)
    change.upsert(STREAMED_LEDGER, streamed_ledger.filter(stays_open))
    change.mark(_LAST_CLOSED_DAY, days_to_close[-1].day.isoformat())


def _get_open_days(books: Books) -> list[PayDay]:
    """Return the streamed ledger's download days that have not closed yet, in date order."""
    download_days = (
        books.read(STREAMED_LEDGER).select(day_of("download_date")).dropna().distinct()
    )
    last_closed_day = date.fromisoformat(
        books.mark(_LAST_CLOSED_DAY, date.min.isoformat())
    )
    min_payout = daily_minimum(books.read(PARAMETERS))
    return [
        PayDay(day, NO_MINIMUM if is_month_end(day) else min_payout)
        for (day,) in sorted(download_days.collect())
        if day > last_closed_day
    ]
