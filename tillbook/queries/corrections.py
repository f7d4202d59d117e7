"""Queries that detect and correct errors in past settlements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.recovery import recover_missing_values
from tillbook.plans import corrections
from tillbook.queries.defaults import SETTLED_DAY
from tillbook.schemas import LEDGER, MERCHANTS, TERMINALS
from tillbook.settings import CLASSIC, Rules
from tillbook.sources.books import Books


def settlement_history_audit(
    spark: SparkSession, data_dir: str, rules: Rules = CLASSIC
) -> DataFrame:
    """Compare actual and expected payouts for each past run, including missed payouts."""
    return corrections.audit_history(Books.open(spark, data_dir), rules)


def merchant_true_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's adjustment for incorrect payouts, duplicates and amendments."""
    return corrections.true_up(Books.open(spark, data_dir).fork())


def settlement_reversal(
    spark: SparkSession, data_dir: str, day: date = SETTLED_DAY
) -> DataFrame:
    """Reverse one day's payouts and return the ledger with the released lodgement references."""
    return corrections.reverse_day(Books.open(spark, data_dir).fork(), day)


def missing_value_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions missing an amount or balance, with values inferred from card history."""
    books = Books.open(spark, data_dir)
    return recover_missing_values(*books.read_all(LEDGER, TERMINALS, MERCHANTS))
