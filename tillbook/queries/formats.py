"""Queries that show how stored values are formatted in documents, for checking layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import banking, dates, money, text
from tillbook.operators.payouts import settlement_days
from tillbook.schemas import LEDGER, MERCHANTS, SETTLEMENTS
from tillbook.settings import CORRECTED, DEFAULT_SETTINGS
from tillbook.sources.books import Books


def format_lodge_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each dated settlement's valid reference with one rebuilt from its date and counter."""
    settlements = Books.open(spark, data_dir).read(SETTLEMENTS)
    settle_date = F.col("settle_date")
    stored_ref = F.col("lodge_ref")
    short_ref, long_ref = (
        banking.format_lodge_ref(
            settle_date, banking.parse_lodge_counter(stored_ref), width
        )
        for width in (banking.SHORT_COUNTER, banking.LONG_COUNTER)
    )
    is_short = F.length(stored_ref) == banking.DAY_DIGITS + banking.SHORT_COUNTER
    return settlements.filter(
        settle_date.isNotNull() & banking.is_valid_lodge_ref(stored_ref)
    ).select(
        settle_date,
        stored_ref,
        F.when(is_short, short_ref).otherwise(long_ref).alias("expected_ref"),
    )


def format_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each merchant's account under both the classic and corrected rules."""
    bsb = F.col("bank_bsb")
    account = F.col("bank_account")
    merchants = Books.open(spark, data_dir).read(MERCHANTS)
    return merchants.select(
        "merchant_id",
        banking.format_account(bsb, account).alias("classic"),
        banking.format_account(bsb, account, CORRECTED).alias("corrected"),
    )


def format_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each settlement amount as cents for the bank file."""
    settlements = Books.open(spark, data_dir).read(SETTLEMENTS)
    amount = F.col("total_amount")
    return settlements.select(
        "lodge_ref", amount, money.format_cents(amount).alias("cents_text")
    )


def format_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ledger row's amount for display in a report."""
    ledger = Books.open(spark, data_dir).read(LEDGER)
    amount = F.col("transaction_amount")
    return ledger.select(
        "transaction_nr", amount, money.format_amount(amount).alias("amount_text")
    )


def center_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each merchant's account title as a centred page heading."""
    merchants = Books.open(spark, data_dir).read(MERCHANTS)
    heading = text.center_text(F.col("account_title"))
    return merchants.select("merchant_id", heading.alias("heading"))


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day in the ledger in every supported date format."""
    ledger = Books.open(spark, data_dir).read(LEDGER)
    days = (
        ledger.select(dates.day_of("transaction_date").alias("trade_day"))
        .dropna()
        .distinct()
    )
    return days.withColumns(
        {
            f"{format_name}_text": dates.format_day(days.trade_day, format_name)
            for format_name in dates.DATE_FORMATS
        }
    )


def output_file_names(
    spark: SparkSession, data_dir: str, prefix: str = DEFAULT_SETTINGS.file_prefix
) -> DataFrame:
    """Return the bank file and report names for each settlement day."""
    settle_date = F.col("settle_date")
    return settlement_days(Books.open(spark, data_dir).read(SETTLEMENTS), None).select(
        settle_date,
        banking.bank_file_name(settle_date, prefix).alias("bank_file"),
        banking.report_file_name(settle_date, prefix).alias("report_file"),
    )
