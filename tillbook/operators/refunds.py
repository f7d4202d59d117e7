"""Detect refunds that create stored value even though all balances reconcile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_money
from tillbook.operators.attribution import attribute_to_merchant
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import with_stock
from tillbook.sources.scratch import materialise

_ACCOUNT_KEY = ["card_id", "merchant_id"]
_ORDER = ["transaction_date", "transaction_nr", "transaction_amount"]


def unbacked_refunds(
    ledger: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return refunds that exceed the card's prior unrefunded spend at the same merchant.

    Each refund is split into `backed` and `unbacked` amounts. Rows are deduplicated and incomplete
    rows are dropped. Only the histories of cards with a refund are sorted.
    """
    df = ledger.select("card_id", "terminal_id", *_ORDER).dropna()
    refunded_cards = df.filter("transaction_amount < 0").select("card_id").distinct()
    df = lookup(
        df, materialise(refunded_cards, "refunded-cards"), "card_id", "left_semi"
    )
    transactions = attribute_to_merchant(df, terminals, merchants.select("merchant_id"))
    transactions = materialise(
        transactions.select(*_ACCOUNT_KEY, *_ORDER).distinct(), "card-trade"
    )
    shortfall = -F.col("transaction_amount") - F.col("stock")
    return (
        with_stock(transactions, _ACCOUNT_KEY, _ORDER, "transaction_amount")
        .filter(shortfall > 0)
        .select(
            *transactions.columns,
            to_money("stock").alias("backed"),
            to_money(shortfall).alias("unbacked")
        )
    )
