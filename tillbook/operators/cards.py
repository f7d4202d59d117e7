"""Card-level queries: counts, transaction history and balances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of
from tillbook.functions.money import to_money
from tillbook.operators.ordered import RunningAggregate, with_running_totals
from tillbook.schemas import UNREADABLE_BALANCE


def distinct_cards(ledger: DataFrame) -> DataFrame:
    """Return the distinct card ids, including null."""
    return ledger.select("card_id").distinct()


def card_count(ledger: DataFrame) -> DataFrame:
    """Return the exact count of distinct cards."""
    return ledger.agg(F.count_distinct("card_id").alias("card_count"))


def busiest_card(ledger: DataFrame) -> str | None:
    """Return the card id with the most rows (lowest on a tie), or `None` if no row has a card."""
    counts = ledger.filter("card_id IS NOT NULL").groupBy("card_id").count()
    top_row = counts.orderBy(F.desc("count"), "card_id").head()
    return top_row and top_row.card_id


def card_transactions(ledger: DataFrame, card_id: str | None) -> DataFrame:
    """Return all ledger rows for the given card."""
    return ledger.filter(F.col("card_id") == F.lit(card_id))


def card_history(ledger: DataFrame) -> DataFrame:
    """Number the ledger rows in card and time order, both globally (`row_no`) and per card."""
    numbered = with_running_totals(
        ledger,
        ["card_id", "transaction_date", "transaction_nr"],
        row_no=RunningAggregate(),
        card_row_no=RunningAggregate(per=["card_id"]),
    )
    return numbered.select("row_no", "card_row_no", *ledger.columns)


def balance_readings(transactions: DataFrame) -> DataFrame:
    """Return each valid, timestamped card balance as a `reading` struct that sorts by time."""
    valid_rows = transactions.filter(
        "card_id IS NOT NULL AND transaction_date IS NOT NULL"
        f" AND card_new_value != {UNREADABLE_BALANCE}"
    )
    reading = F.struct("transaction_date", "transaction_nr", "card_new_value")
    return valid_rows.select("card_id", reading.alias("reading"))


def latest_balances(feed: DataFrame) -> DataFrame:
    """Return each card's latest balance, ignoring rows dated after their download (clock skew)."""
    valid_rows = feed.filter(
        "download_date IS NULL OR transaction_date <= download_date"
    )
    latest = (
        balance_readings(valid_rows)
        .groupBy("card_id")
        .agg(F.max("reading").alias("latest"))
    )
    return latest.selectExpr(
        "card_id",
        "latest.card_new_value AS balance",
        "latest.transaction_date AS last_used",
        "latest.transaction_nr AS last_nr",
    )


def stored_value_outstanding(ledger: DataFrame) -> DataFrame:
    """Return the number of cards with a known balance and their total balance per trading day.

    Computed as a cumulative sum of balance deltas, so a card contributes rows only for the days
    it was used. In both windows, a partition has at most one row per calendar day.
    """
    closing_balances = (
        balance_readings(ledger)
        .groupBy("card_id", day_of("reading.transaction_date").alias("trade_day"))
        .agg(F.max("reading")["card_new_value"].alias("balance"))
    )
    previous_balance = F.lag("balance").over(
        Window.partitionBy("card_id").orderBy("trade_day")
    )
    daily_deltas = (
        closing_balances.withColumn("before", previous_balance)
        .groupBy("trade_day")
        .agg(
            F.expr("count_if(before IS NULL) AS new_cards"),
            F.expr("sum(balance - coalesce(before, 0)) AS change"),
        )
    )
    cumulative_window = Window.orderBy("trade_day")
    return daily_deltas.select(
        "trade_day",
        F.sum("new_cards").over(cumulative_window).alias("cards"),
        to_money(F.sum("change").over(cumulative_window)).alias("outstanding"),
    )
