"""Forecast each merchant's takings for the next seven days.

A forecast is the merchant's weekly level multiplied by its weekday share. Both are exponentially
weighted averages over all earlier weeks. For merchants with few sales, weekday seasonality is
shrunk strongly towards the market-wide pattern.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import start_of_day, timestamp_ntz_lit
from tillbook.functions.money import to_money
from tillbook.operators.takings import daily_merchant_totals
from tillbook.sources.scratch import materialise

_DAYS = range(7)
# Weight of each week relative to the following week.
_WEEKLY_DECAY = 0.85
# Weighted sales count at which the merchant and market weekday patterns get equal weight.
_SALES_FOR_OWN_PATTERN = 60.0


def merchant_takings_forecast(
    feed: DataFrame, terminals: DataFrame, merchants: DataFrame, first_day: date
) -> DataFrame:
    """Return a `forecast` for each of the seven days from `first_day`, using only earlier rows.

    For backtesting, `actual` and `week_before` hold the takings on that day and a week earlier.
    """
    horizon = timestamp_ntz_lit(start_of_day(first_day + timedelta(days=len(_DAYS))))
    totals = daily_merchant_totals(
        feed.filter(F.col("transaction_date") < horizon), terminals, merchants
    )
    offset = F.datediff("trade_day", F.lit(first_day))
    daily = materialise(totals, "daily-takings").withColumns(
        {"weekday": F.pmod(offset, 7), "weeks_ago": -F.floor(offset / 7)}
    )
    daily = daily.withColumn(
        "weight",
        F.when(F.col("weeks_ago") > 0, F.pow(_WEEKLY_DECAY, F.col("weeks_ago") - 1)),
    )

    def sum_by_weekday(amount: str, name: str) -> Column:
        sums = (f"sum({amount}) FILTER (WHERE weekday = {day})" for day in _DAYS)
        return F.expr(f"array({', '.join(sums)}) AS {name}")

    histories = (
        daily.groupBy("merchant_id")
        .agg(
            F.max("weeks_ago").alias("weeks_ago"),
            F.expr("sum(weight * row_count) AS sales"),
            F.expr("sum(weight * day_total) AS takings"),
            sum_by_weekday("weight * day_total", "own"),
            sum_by_weekday("IF(weeks_ago = 0, day_total, 0)", "actual"),
            sum_by_weekday("IF(weeks_ago = 1, day_total, 0)", "week_before"),
        )
        .join(_weighted_trading_weeks(daily), "weeks_ago")
        .select(
            "*",
            F.posexplode(F.lit(_market_weekday_shares(daily))).alias(
                "weekday", "market_share"
            ),
        )
    )

    weekday = F.col("weekday")
    own_weight = F.col("sales") / (F.col("sales") + _SALES_FOR_OWN_PATTERN)
    own_takings = F.coalesce(F.col("own")[weekday], F.lit(0.0))
    blended = own_weight * own_takings + (1 - own_weight) * F.col("takings") * F.col(
        "market_share"
    )
    return histories.select(
        "merchant_id",
        F.date_add(F.lit(first_day), weekday).alias("trade_day"),
        to_money(F.col("actual")[weekday]).alias("actual"),
        to_money(F.col("week_before")[weekday]).alias("week_before"),
        F.coalesce(F.round(blended / F.col("weeks"), 4), F.lit(0.0)).alias("forecast"),
    )


def _weighted_trading_weeks(daily: DataFrame) -> DataFrame:
    """Return the weighted trading `weeks` (at least 1) for a merchant that started `weeks_ago`.

    Each week is scaled by its volume relative to the busiest week. Weeks that predate the feed
    contain only late or misdated rows, so they have little effect on the average.
    """
    weekly = (
        daily.filter("weeks_ago > 0")
        .groupBy("weeks_ago", "weight")
        .agg(F.sum("row_count").alias("n"))
    )
    window = Window.orderBy("weeks_ago")
    weeks = F.sum(F.col("weight") * F.col("n")).over(window) / F.max("n").over(window)
    return weekly.select("weeks_ago", F.greatest(weeks, F.lit(1.0)).alias("weeks"))


def _market_weekday_shares(daily: DataFrame) -> list[float]:
    """Return each weekday's share of weighted takings across all merchants."""
    sum_exprs = (
        f"sum(weight * day_total) FILTER (WHERE weekday = {day})" for day in _DAYS
    )
    sums = [max(value or 0.0, 0.0) for value in daily.selectExpr(*sum_exprs).head()]
    return [value / sum(sums) if any(sums) else 1 / len(sums) for value in sums]
