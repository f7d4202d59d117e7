"""Fraud detection queries for cards and terminals with inconsistent balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import chains, fraud, order_repair, refunds, rings
from tillbook.plans import fraud as fraud_jobs
from tillbook.schemas import FAILED_STATUS, FEED, LEDGER, MERCHANTS, TERMINALS
from tillbook.settings import CLASSIC, CORRECTED, Rules
from tillbook.sources.books import Books
from tillbook.sources.scratch import materialise


def fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both balance checks over the full history and return the anomaly tables' contents."""
    return fraud_jobs.run_fraud_report(Books.open(spark, data_dir).fork())


def fraud_report_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both checks under the corrected rules and return each finding with its discrepancy."""
    books = Books.open(spark, data_dir).fork()
    findings = materialise(
        fraud.find_anomalies(books.read(LEDGER), CORRECTED), "findings"
    )
    fraud_jobs.store_findings(books, findings)
    return findings


def fraud_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings added or removed by loading the feed."""
    books = Books.open(spark, data_dir).fork()
    fraud_jobs.run_fraud_report(books, keep_history=True)
    return fraud_jobs.load_and_update_findings(books)


def balance_discontinuities(
    spark: SparkSession, data_dir: str, rules: Rules = CLASSIC
) -> DataFrame:
    """Return rows whose opening balance differs from the card's previous closing balance."""
    return fraud.balance_discontinuities(
        Books.open(spark, data_dir).read(LEDGER), rules
    )


def arithmetic_mismatches(
    spark: SparkSession, data_dir: str, rules: Rules = CLASSIC
) -> DataFrame:
    """Return rows whose closing balance differs from the opening balance minus the amount."""
    return fraud.arithmetic_mismatches(Books.open(spark, data_dir).read(LEDGER), rules)


def enrich_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build anomaly rows from the ledger for transaction numbers marked as failed in the feed."""
    feed, ledger = Books.open(spark, data_dir).read_all(FEED, LEDGER)
    return fraud.enrich_anomalies(
        feed.filter(F.col("transaction_status") == FAILED_STATUS), ledger
    )


def flagged_payout_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each payout comes from failed or flagged transactions."""
    return fraud.flagged_payout_exposure(Books.open(spark, data_dir).read(LEDGER))


def card_break_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each card's balance increases and decreases that have no matching transaction."""
    return fraud.card_break_summary(Books.open(spark, data_dir).read(LEDGER))


def terminal_break_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each terminal's transactions that have a balance mismatch."""
    return fraud.terminal_break_rates(
        *Books.open(spark, data_dir).read_all(LEDGER, TERMINALS)
    )


def double_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find charges with the same card, terminal and amount at most `within_seconds` apart."""
    return fraud.double_charges(
        Books.open(spark, data_dir).read(LEDGER), within_seconds
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards by the terminals where their balances decreased by less than the amount paid."""
    return rings.fraud_rings(Books.open(spark, data_dir).read(LEDGER))


def cloned_card_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with interleaved balance chains, a sign of card cloning."""
    return chains.cloned_card_chains(Books.open(spark, data_dir).read(LEDGER))


def card_order_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use balances to reorder the histories of cards with incorrect or missing timestamps."""
    return order_repair.card_order_repair(Books.open(spark, data_dir).read(LEDGER))


def unbacked_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunds that exceed the card's prior spend at the same merchant."""
    books = Books.open(spark, data_dir)
    return refunds.unbacked_refunds(*books.read_all(LEDGER, TERMINALS, MERCHANTS))


def card_block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards to block, with each card's spend after it could first have been blocked."""
    return fraud_jobs.publish_block_list(Books.open(spark, data_dir).fork())
