"""Approximate aggregations using mergeable, bounded-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of, month_of
from tillbook.operators.attribution import owned_terminals
from tillbook.operators.joins import lookup

# A theta sketch keeps the 2^14 smallest card hashes (at most 128 KiB). It is exact below that
# cardinality and has about 0.8% error above it. Unlike HyperLogLog, its merged estimate does not
# depend on row order.
_SKETCH_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_merchant_cards(
    ledger: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Estimate distinct cards per merchant and month. A null month holds the all-time count."""
    terminal_sketches = _card_sketches(
        ledger, F.col("terminal_id"), month_of("transaction_date").alias("month_start")
    )
    merchant = F.col("merchant_id")
    month = F.col("month_start")
    return (
        terminal_sketches.join(terminals, "terminal_id")
        .groupingSets([[merchant, month], [merchant]], merchant, month)
        .agg(F.theta_sketch_estimate(_union_sketches("sketch")).alias("cards"))
        .join(merchants.select("merchant_id"), "merchant_id")
    )


def daily_card_sketches(ledger: DataFrame) -> DataFrame:
    """Build one theta `sketch` of card ids per trading day."""
    return _card_sketches(ledger, day_of("transaction_date").alias("trade_day"))


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per day. A card present in several sketches is counted once."""
    return sketches.groupBy("trade_day").agg(_union_sketches("sketch").alias("sketch"))


def cards_between(sketches: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Estimate distinct cards from `first_day` through `last_day` using only the daily sketches."""
    in_range = sketches.filter(F.col("trade_day").between(first_day, last_day))
    return in_range.agg(
        F.theta_sketch_estimate(_union_sketches("sketch")).alias("cards")
    )


def active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct card counts.

    The unpartitioned window processes only one sketch per calendar day.
    """
    merged = _union_sketches("sketch")
    day_window = Window.orderBy(F.unix_date("trade_day"))
    frame_starts = {
        "cards_day": 0,
        "cards_week": -6,
        "cards_to_date": Window.unboundedPreceding,
    }
    return sketches.select(
        "trade_day",
        *(
            F.theta_sketch_estimate(
                merged.over(day_window.rangeBetween(start, 0))
            ).alias(name)
            for name, start in frame_starts.items()
        ),
    )


def approx_amount_quantiles(
    ledger: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amount for each merchant."""
    purchases = ledger.filter("transaction_amount > 0").select(
        "terminal_id", "transaction_amount"
    )
    estimates = F.percentile_approx(
        "transaction_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup(purchases, owned_terminals(terminals, merchants), "terminal_id", "inner")
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("purchases"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values in at least `min_share` of the non-null rows of `column`, with counts.

    A frequent-items pass produces a bounded candidate list with no false negatives, and a second
    pass counts the candidates exactly. The long tail of rare values is never shuffled.
    """
    members = df.select(F.col(column).alias("member_id")).dropna()
    candidates = members.freqItems(["member_id"], min_share / 2).head()[0]
    member_id = F.col("member_id")
    counts = members.groupBy(
        F.when(member_id.isin(candidates), member_id).alias("member_id")
    ).agg(F.count("*").alias("row_estimate"))
    total_rows = counts.agg(F.sum("row_estimate")).scalar()
    return counts.filter(
        member_id.isNotNull() & (F.col("row_estimate") / total_rows >= min_share)
    )


def busiest_cards_and_terminals(feed: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the cards and terminals that each account for at least `min_share` of the feed."""
    cards, terminals = (
        find_heavy_hitters(feed, f"{kind}_id", min_share).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind in ("card", "terminal")
    )
    return cards.unionByName(terminals)


def _card_sketches(ledger: DataFrame, *group_by: Column) -> DataFrame:
    valid = ledger.filter("card_id IS NOT NULL AND transaction_date IS NOT NULL")
    return valid.groupBy(*group_by).agg(
        F.theta_sketch_agg("card_id", _SKETCH_BITS).alias("sketch")
    )


def _union_sketches(column: str) -> Column:
    return F.theta_union_agg(column, _SKETCH_BITS)
