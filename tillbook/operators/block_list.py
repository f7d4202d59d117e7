"""Build the card block list and total the sales made after each card could have been blocked."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import to_money
from tillbook.operators.fraud import excess
from tillbook.operators.joins import lookup
from tillbook.schemas import FEED, TIME, UNREADABLE_BALANCE
from tillbook.sources.scratch import materialise

# A single terminal may be faulty. An excess balance at two terminals implicates the card.
MIN_REPORTING_TERMINALS = 2


def detect_suspect_cards(transactions: DataFrame) -> DataFrame:
    """Return cards with an excess balance at `MIN_REPORTING_TERMINALS` or more terminals.

    `detected_at` is the download time at which the card reached that threshold.
    """
    excess_rows = transactions.dropna(
        subset=["card_id", "terminal_id", "download_date"]
    ).filter((F.col("card_new_value") != UNREADABLE_BALANCE) & (excess() > 0))
    # Spark pushes the per-card row number limit below the window's shuffle.
    terminal_rank = F.row_number().over(
        Window.partitionBy("card_id").orderBy("detected_at")
    )
    return (
        excess_rows.groupBy("card_id", "terminal_id")
        .agg(F.min("download_date").alias("detected_at"))
        .withColumn("turn", terminal_rank)
        .filter(F.col("turn") == MIN_REPORTING_TERMINALS)
        .select("card_id", "detected_at")
    )


def card_block_list(
    ledger: DataFrame, feed: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return cards to block with their `reason`, earliest block time `listed_at` and later sales.

    A card is 'confirmed' if a review found fraud, and otherwise 'suspected' once detected, unless
    a review cleared it. Feed rows are included whether or not they are loaded yet. Duplicate sales
    are counted once, at their lowest amount.
    """
    transactions = ledger.select(*FEED.columns).unionByName(feed)
    reviews_by_card = reviews.filter("card_id IS NOT NULL").groupBy("card_id")
    verdicts = reviews_by_card.agg(
        F.expr("min(reviewed_on) FILTER (WHERE is_fraud = 1)")
        .cast(TIME)
        .alias("confirmed_at"),
        F.expr("count_if(is_fraud = 1) > 0 AS is_confirmed"),
        F.expr("count_if(is_fraud = 0) > 0 AS is_cleared"),
    )
    blocked_cards = (
        detect_suspect_cards(transactions)
        .join(verdicts, "card_id", "full")
        .filter("is_confirmed OR (detected_at IS NOT NULL AND is_cleared IS NOT TRUE)")
        .selectExpr(
            "card_id",
            "IF(is_confirmed, 'confirmed', 'suspected') AS reason",
            "least(detected_at, confirmed_at) AS listed_at",
        )
    )
    blocked_cards = materialise(blocked_cards, "listed-cards")

    sale_key = ["card_id", "transaction_nr", "terminal_id", "transaction_date"]
    charges = transactions.filter("transaction_amount > 0").select(
        *sale_key, "transaction_amount"
    )
    later_sales = (
        lookup(charges, blocked_cards, "card_id", "inner")
        .filter("transaction_date > listed_at")
        .groupBy(*sale_key)
        .agg(F.min("transaction_amount").alias("amount"))
        .groupBy("card_id")
        .agg(F.count("*").alias("later_sales"), F.sum("amount").alias("later_total"))
    )
    return blocked_cards.join(later_sales, "card_id", "left").withColumns(
        {
            "later_sales": F.coalesce("later_sales", F.lit(0)),
            "later_total": to_money("later_total"),
        }
    )
