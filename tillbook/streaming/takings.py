"""Streaming sales totals per merchant and trading day, with no cutoff for late-arriving rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.joins import null_safe_anti_join
from tillbook.operators.takings import daily_merchant_totals
from tillbook.schemas import (
    BIGINT,
    DATE,
    MERCHANTS,
    MONEY,
    TERMINALS,
    TEXT,
    TIME,
    Table,
    build_schema,
)
from tillbook.sources.books import Books, Change
from tillbook.sources.scratch import materialise
from tillbook.streaming.feed import start_stream

MERCHANT_DAY_TOTALS = Table(
    "merchant_day_totals",
    build_schema(merchant_id=BIGINT, trade_day=DATE, row_count=BIGINT, day_total=MONEY),
    key=("merchant_id", "trade_day"),
)
# Deduplication key: rows that match on all these columns are repeat downloads of the same sale.
COUNTED_SALES = Table(
    "counted_sales",
    build_schema(
        transaction_nr=BIGINT,
        terminal_id=TEXT,
        card_id=TEXT,
        transaction_date=TIME,
        transaction_amount=MONEY,
    ),
)


def stream_merchant_day_totals(
    books: Books, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate sales and incrementally aggregate them by merchant and trading day."""
    sales = feed.filter("transaction_date IS NOT NULL").select(*COUNTED_SALES.columns)
    return start_stream(books, "merchant_day_totals", sales, _upsert_totals, interval)


def _upsert_totals(change: Change, sales: DataFrame) -> None:
    books = change.draft
    # Transaction numbers are assigned on arrival, so Parquet can skip most already counted sales.
    transaction_nr = F.col("transaction_nr")
    min_transaction_nr = sales.agg(F.min(transaction_nr)).scalar()
    counted_sales = books.read(COUNTED_SALES).filter(
        transaction_nr.isNull() | (transaction_nr >= min_transaction_nr)
    )
    new_sales = change.append(
        COUNTED_SALES, null_safe_anti_join(sales, counted_sales).distinct()
    )

    key_columns = MERCHANT_DAY_TOTALS.key
    totals = daily_merchant_totals(new_sales, *books.read_all(TERMINALS, MERCHANTS))
    if books.has(MERCHANT_DAY_TOTALS):
        batch_totals = materialise(totals, "additions")
        totals = (
            books.read_matching(MERCHANT_DAY_TOTALS, batch_totals.select(*key_columns))
            .unionByName(batch_totals)
            .groupBy(*key_columns)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("day_total").alias("day_total"),
            )
        )
    change.upsert(MERCHANT_DAY_TOTALS, totals)
