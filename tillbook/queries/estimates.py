"""Approximate counts and quantiles, plus model-based scores, forecasts and segments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import card_fraud, forecast, segments, unusual
from tillbook.operators import sketches
from tillbook.plans.housekeeping import update_card_sketches
from tillbook.queries.defaults import FORECAST_FROM, HOLDOUT_FROM
from tillbook.schemas import CARD_REVIEWS, FEED, LEDGER, MERCHANTS, TERMINALS
from tillbook.sources.books import Books


def approx_merchant_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's distinct card count, per month and overall."""
    tables = Books.open(spark, data_dir).read_all(LEDGER, TERMINALS, MERCHANTS)
    return sketches.approx_merchant_cards(*tables)


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time active card counts from stored daily sketches."""
    books = Books.open(spark, data_dir).fork()
    return sketches.active_cards(update_card_sketches(books, books.read(LEDGER)))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate purchase amount quantiles for each merchant."""
    tables = Books.open(spark, data_dir).read_all(LEDGER, TERMINALS, MERCHANTS)
    return sketches.approx_amount_quantiles(*tables)


def approx_busiest_cards_and_terminals(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the cards and terminals that each account for at least `min_share` of the feed."""
    return sketches.busiest_cards_and_terminals(
        Books.open(spark, data_dir).read(FEED), min_share
    )


def card_fraud_model(
    spark: SparkSession, data_dir: str, train_before: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict each card's fraud probability, training on review labels before `train_before`."""
    tables = Books.open(spark, data_dir).read_all(FEED, LEDGER, CARD_REVIEWS)
    return card_fraud.card_fraud_scores(*tables, train_before)


def merchant_takings_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_FROM
) -> DataFrame:
    """Return each merchant's forecast and actual revenue for the week from `start_date`."""
    tables = Books.open(spark, data_dir).read_all(FEED, TERMINALS, MERCHANTS)
    return forecast.merchant_takings_forecast(*tables, start_date)


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment merchants by their trading hours."""
    tables = Books.open(spark, data_dir).read_all(LEDGER, TERMINALS, MERCHANTS)
    return segments.merchant_segments(*tables)


def unusual_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's anomaly score against its card and merchant baselines."""
    tables = Books.open(spark, data_dir).read_all(LEDGER, TERMINALS, MERCHANTS)
    return unusual.unusual_transaction_scores(*tables)
