"""Queries that generate the bank file and summary report, in full or by section."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.banking import format_account
from tillbook.operators import bank_file, payouts, report
from tillbook.plans import banking
from tillbook.queries.defaults import LOAD_DAY, REPORT_DAY
from tillbook.schemas import MERCHANTS, ORGANISATION, SETTLEMENTS
from tillbook.settings import CORRECTED, DEFAULT_SETTINGS, Settings
from tillbook.sources.books import Books
from tillbook.sources.documents import read_documents, write_documents
from tillbook.sources.scratch import scratch_path


def deskbank_file(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one day's bank file and return its records."""
    books = Books.open(spark, data_dir).fork()
    documents = banking.deskbank_file(
        books, _resolve_output_dir(spark, out_dir), day, settings
    )
    return documents.bank_file().select("line_no", "line")


def deskbank_file_corrected(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one day's bank file under the corrected rules and return its records."""
    return deskbank_file(spark, data_dir, day, Settings(rules=CORRECTED), out_dir)


def daily_banking_summary(
    spark: SparkSession,
    data_dir: str,
    day: date | None = REPORT_DAY,
    run_day: date = LOAD_DAY,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one day's report and bank file, and return the body of the report."""
    books = Books.open(spark, data_dir).fork()
    resolved_dir = _resolve_output_dir(spark, out_dir)
    documents = banking.daily_banking_summary(
        books, resolved_dir, run_day, day, settings
    )
    return documents.report_body().select("line_no", "line")


def banking_files_backfill(
    spark: SparkSession,
    data_dir: str,
    run_day: date = LOAD_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill every settlement day's bank file and report, and return the daily control totals."""
    return banking.backfill_documents(
        Books.open(spark, data_dir), _resolve_output_dir(spark, out_dir), run_day
    )


def deskbank_file_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every day's bank file, parse it as the bank would, and reconcile with settlements."""
    books = Books.open(spark, data_dir).fork()
    out_dir = _resolve_output_dir(spark)
    banking.deskbank_file(books, out_dir, None)
    return banking.verify_bank_files(books, out_dir)


def write_deskbank_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every day's bank file and return the lines read back from the files."""
    out_dir = _resolve_output_dir(spark)
    banking.deskbank_file(Books.open(spark, data_dir), out_dir, None)
    return read_documents(spark, out_dir, "*.dat")


def write_summary_report(
    spark: SparkSession, data_dir: str, run_day: date = LOAD_DAY
) -> DataFrame:
    """Write every day's report and return the lines read back from the files."""
    out_dir = _resolve_output_dir(spark)
    documents = banking.prepare_documents(Books.open(spark, data_dir), None)
    write_documents(documents.report(run_day), out_dir)
    return read_documents(spark, out_dir, "*.rpt")


def settlements_on(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the settlements for the given day."""
    return payouts.settlements_on(Books.open(spark, data_dir).read(SETTLEMENTS), day)


def payout_details(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return all dated payouts, or one day's, with the merchant's current name and account."""
    tables = Books.open(spark, data_dir).read_all(SETTLEMENTS, MERCHANTS)
    return payouts.payout_details(*tables, day)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payout count and total amount for each day's documents."""
    settlements, merchants = Books.open(spark, data_dir).read_all(
        SETTLEMENTS, MERCHANTS
    )
    return payouts.control_totals(
        payouts.payouts_on(settlements, merchants, None),
        payouts.settlement_days(settlements, None),
    )


def organisation_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer account and its total debit for each settlement day."""
    payer = payouts.organisation_account(Books.open(spark, data_dir).read(ORGANISATION))
    return control_totals(spark, data_dir).select(
        "settle_date",
        payer.title.alias("account_title"),
        format_account(payer.bsb, payer.number).alias("account"),
        "total_amount",
    )


def deskbank_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header record of each day's bank file."""
    settlements = Books.open(spark, data_dir).read(SETTLEMENTS)
    return bank_file.deskbank_header(payouts.settlement_days(settlements, None))


def deskbank_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payout detail records of each day's bank file."""
    return bank_file.deskbank_details(_get_ordered_payouts(spark, data_dir))


def deskbank_trailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailer record of each day's bank file."""
    return bank_file.deskbank_trailer(control_totals(spark, data_dir))


def report_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles and column headings of each day's report."""
    settlements = Books.open(spark, data_dir).read(SETTLEMENTS)
    return report.report_header(payouts.settlement_days(settlements, None))


def report_merchant_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant credit lines of each day's report."""
    return report.report_merchant_lines(_get_ordered_payouts(spark, data_dir))


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer debit and balance lines of each day's report."""
    payer_account = payouts.organisation_account(
        Books.open(spark, data_dir).read(ORGANISATION)
    )
    return report.report_totals(control_totals(spark, data_dir), payer_account)


def report_footer(
    spark: SparkSession, data_dir: str, run_day: date = LOAD_DAY
) -> DataFrame:
    """Return the footer lines of each day's report."""
    return report.report_footer(control_totals(spark, data_dir), run_day)


def report_header_footer(
    spark: SparkSession, data_dir: str, run_day: date = LOAD_DAY
) -> DataFrame:
    """Return the nine header and footer lines of each day's report."""
    return report.report_frame(control_totals(spark, data_dir), run_day)


def _get_ordered_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Books.open(spark, data_dir).read_all(SETTLEMENTS, MERCHANTS)
    return payouts.in_document_order(payouts.payouts_on(*tables, None))


def _resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    return out_dir or scratch_path(spark, "documents")
