"""Reconciliations and audits."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import audit, reconcile
from tillbook.operators.ingest import new_transactions
from tillbook.operators.settle import daily_minimum
from tillbook.queries.defaults import TODAY
from tillbook.schemas import FEED, LEDGER, MERCHANTS, PARAMETERS, SETTLEMENTS, TERMINALS
from tillbook.sources.books import Books


def lodgement_total(
    spark: SparkSession, data_dir: str, lodge_ref: str | None = None
) -> DataFrame:
    """Sum transaction amounts by lodgement reference, optionally filtered to one `lodge_ref`."""
    return reconcile.lodgement_total(
        Books.open(spark, data_dir).settled_ledger(), lodge_ref
    )


def lodgement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each payout against the transactions with the same lodgement reference."""
    books = Books.open(spark, data_dir)
    return reconcile.lodgement_reconciliation(
        books.settled_ledger(), books.read(SETTLEMENTS)
    )


def ledger_balance_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the ledger total down into settled, due, carried-forward and unattributable amounts."""
    books = Books.open(spark, data_dir)
    minimum = daily_minimum(books.read(PARAMETERS))
    return reconcile.ledger_balance_proof(
        *books.read_all(LEDGER, TERMINALS, MERCHANTS), minimum
    )


def unattributed_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return takings in the ledger or feed that match no merchant and so will never be paid."""
    books = Books.open(spark, data_dir)
    new_rows = new_transactions(*books.read_all(FEED, LEDGER))
    unsettled = books.open_ledger().drop("lodge_ref").unionByName(new_rows)
    return reconcile.unattributed_takings(
        unsettled, *books.read_all(TERMINALS, MERCHANTS)
    )


def feed_ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction numbers whose records differ between the feed and the ledger."""
    return reconcile.feed_ledger_drift(
        *Books.open(spark, data_dir).read_all(FEED, LEDGER)
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that were paid more than once."""
    return reconcile.duplicate_payments(Books.open(spark, data_dir).settled_ledger())


def transaction_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of transaction numbers missing from both the feed and the ledger."""
    return reconcile.transaction_number_gaps(
        *Books.open(spark, data_dir).read_all(FEED, LEDGER)
    )


def lodge_ref_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return references that are malformed, misdated, duplicated, or ambiguous in the bank file."""
    return audit.lodge_ref_audit(Books.open(spark, data_dir).read(SETTLEMENTS))


def merchant_bank_details_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchants whose bank details would produce an invalid bank file record."""
    tables = Books.open(spark, data_dir).read_all(MERCHANTS, SETTLEMENTS)
    return audit.merchant_bank_details_check(*tables)


def terminal_download_health(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Report each terminal's download latency and check for clock skew."""
    tables = Books.open(spark, data_dir).read_all(FEED, TERMINALS)
    return audit.terminal_download_health(*tables, as_of)


def audit_sample(
    spark: SparkSession, data_dir: str, interval: Decimal = Decimal(500)
) -> DataFrame:
    """Return a deterministic sample of paid transactions, one for every `interval` dollars."""
    return audit.audit_sample(Books.open(spark, data_dir).settled_ledger(), interval)
