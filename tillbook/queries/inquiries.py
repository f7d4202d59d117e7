"""Lookup queries for cards, merchants and merchant revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_day
from tillbook.operators import attribution, cards, takings
from tillbook.operators.settle import pending_settlements
from tillbook.queries.defaults import LOAD_DAY, TRADE_DAY_TEXT
from tillbook.schemas import FEED, LEDGER, MERCHANTS, SETTLEMENTS, TERMINALS
from tillbook.sources.books import Books
from tillbook.sources.tables import blank_to_null


def card_transactions(
    spark: SparkSession, data_dir: str, card_id: str | None = None
) -> DataFrame:
    """Return all ledger rows for a card, defaulting to the card with the most rows."""
    books = Books.open(spark, data_dir)
    card_id = card_id or cards.busiest_card(books.read(LEDGER))
    return blank_to_null(
        cards.card_transactions(books.read(LEDGER, verbatim=True), card_id)
    )


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ledger with row numbers ordered by card and transaction time."""
    return cards.card_history(Books.open(spark, data_dir).read(LEDGER))


def distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct card IDs in the ledger."""
    return cards.distinct_cards(Books.open(spark, data_dir).read(LEDGER))


def card_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct cards in the ledger."""
    return cards.card_count(Books.open(spark, data_dir).read(LEDGER))


def stored_value_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total balance across all cards at the end of each trading day."""
    return cards.stored_value_outstanding(Books.open(spark, data_dir).read(LEDGER))


def attribute_to_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ledger rows to their merchant's ID and name, dropping unmatched rows."""
    ledger, terminals, merchants = _read_attribution_tables(spark, data_dir)
    merchant_names = merchants.select("merchant_id", "last_name")
    return attribution.attribute_to_merchant(ledger, terminals, merchant_names)


def merchant_transactions(
    spark: SparkSession, data_dir: str, merchant_ids: DataFrame | None = None
) -> DataFrame:
    """Return ledger rows for the given merchants, defaulting to those with a pending settlement."""
    books = Books.open(spark, data_dir)
    if merchant_ids is None:
        merchant_ids = pending_settlements(books.read(SETTLEMENTS))
    tables = books.read_all(LEDGER, TERMINALS, MERCHANTS)
    return attribution.merchant_transactions(*tables, merchant_ids)


def active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchants with at least one row in the feed."""
    tables = Books.open(spark, data_dir).read_all(FEED, TERMINALS, MERCHANTS)
    return takings.active_merchants(*tables)


def merchant_day_total(
    spark: SparkSession,
    data_dir: str,
    merchant_id: int | None = None,
    day_text: str = TRADE_DAY_TEXT,
) -> DataFrame:
    """Return one day's revenue for a merchant, defaulting to the one with the most terminals."""
    ledger, terminals, merchants = _read_attribution_tables(spark, data_dir)
    if merchant_id is None:
        counts = (
            attribution.owned_terminals(terminals, merchants)
            .groupBy("merchant_id")
            .count()
        )
        top_merchant = counts.orderBy(F.desc("count"), "merchant_id").head()
        merchant_id = top_merchant and top_merchant.merchant_id
    day = parse_day(day_text)
    return takings.merchant_day_total(ledger, terminals, merchants, merchant_id, day)


def daily_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by merchant and trading day."""
    return takings.daily_merchant_totals(*_read_attribution_tables(spark, data_dir))


def unsettled_ageing(
    spark: SparkSession, data_dir: str, as_of: date = LOAD_DAY
) -> DataFrame:
    """Return each merchant's unsettled amounts by age bucket."""
    books = Books.open(spark, data_dir)
    lookup_tables = books.read_all(TERMINALS, MERCHANTS)
    return takings.unsettled_ageing(books.open_ledger(), *lookup_tables, as_of)


def merchant_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's revenue, payouts and running balance by month."""
    tables = Books.open(spark, data_dir).read_all(
        LEDGER, TERMINALS, MERCHANTS, SETTLEMENTS
    )
    return takings.merchant_monthly_statement(*tables)


def remittance_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each payout by terminal and trading day so the merchant can reconcile it."""
    books = Books.open(spark, data_dir)
    return takings.remittance_advice(books.settled_ledger(), books.read(SETTLEMENTS))


def settlement_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, p95 and maximum days from transaction to payout for each merchant."""
    books = Books.open(spark, data_dir)
    return takings.settlement_delay(books.settled_ledger(), books.read(SETTLEMENTS))


def _read_attribution_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Books.open(spark, data_dir).read_all(LEDGER, TERMINALS, MERCHANTS)
