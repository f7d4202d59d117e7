"""Ingestion and validation queries for the downloaded feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import ingest
from tillbook.plans import loading
from tillbook.queries.defaults import TRADE_DAY_TEXT
from tillbook.schemas import FEED, LEDGER, LOAD_QUARANTINE
from tillbook.settings import CORRECTED
from tillbook.sources.books import Books


def new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that the next load would append to the ledger."""
    return ingest.new_transactions(*Books.open(spark, data_dir).read_all(FEED, LEDGER))


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed rows whose transaction number is not in the ledger and return the full ledger."""
    books = Books.open(spark, data_dir).fork()
    loading.load_feed(books)
    return books.read(LEDGER)


def ingest_transactions_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each new transaction number exactly once; return each feed row with its disposition."""
    books = Books.open(spark, data_dir).fork()
    feed = ingest.with_loaded_flag(*books.read_all(FEED, LEDGER))
    already_loaded = feed.filter("is_loaded").drop("is_loaded")
    new_rows = feed.filter("NOT is_loaded").drop("is_loaded")
    with books.change() as change:
        change.clear(LOAD_QUARANTINE)
        loaded = loading.append_new_transactions(change, new_rows, CORRECTED).drop(
            "lodge_ref"
        )
    return (
        already_loaded.withColumn("disposition", F.lit("already_loaded"))
        .unionByName(loaded.withColumn("disposition", F.lit("loaded")))
        .unionByName(
            books.read(LOAD_QUARANTINE).withColumnRenamed("reason", "disposition")
        )
    )


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed rows that fail a data quality rule and return failure counts per rule."""
    return loading.validate_feed(Books.open(spark, data_dir).fork())


def merchant_day_summary(
    spark: SparkSession, data_dir: str, day_text: str = TRADE_DAY_TEXT
) -> DataFrame:
    """Load the feed and return each active merchant's revenue for a day, e.g. `04-Apr-2018`."""
    return loading.merchant_day_summary(Books.open(spark, data_dir).fork(), day_text)
