"""Jobs that write each settlement day's bank file and summary report, and verify the output."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.banking import (
    bank_file_name,
    parse_document_day,
    report_file_name,
)
from tillbook.functions.money import to_money
from tillbook.operators import bank_file, report
from tillbook.operators.payouts import (
    control_totals,
    in_document_order,
    organisation_account,
    payouts_on,
    settlement_days,
)
from tillbook.schemas import (
    MERCHANTS,
    ORGANISATION,
    SETTLEMENTS,
    TEXT,
    Table,
    build_schema,
)
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.books import Books
from tillbook.sources.documents import read_documents, write_documents
from tillbook.sources.scratch import materialise

REJECTED_PAYOUTS = Table(
    "rejected_payouts", build_schema(SETTLEMENTS.schema, reason=TEXT)
)
UNREADABLE_LINES = Table("unreadable_lines", build_schema(file_name=TEXT, line=TEXT))


@dataclass(frozen=True)
class Documents:
    """The bank file and report for one or more days, both rendered from the same payouts."""

    books: Books
    payouts: DataFrame
    totals: DataFrame
    settings: Settings

    def bank_file(self) -> DataFrame:
        lines = bank_file.deskbank_lines(self.payouts, self.totals, self.settings)
        file_name = bank_file_name(F.col("settle_date"), self.settings.file_prefix)
        return lines.withColumn("file_name", file_name)

    def report_body(self) -> DataFrame:
        payer_account = organisation_account(self.books.read(ORGANISATION))
        return report.report_body(
            self.payouts, self.totals, payer_account, self.settings
        )

    def report(self, dispatch_day: date) -> DataFrame:
        frame_lines = report.report_frame(self.totals, dispatch_day, self.settings)
        file_name = report_file_name(F.col("settle_date"), self.settings.file_prefix)
        return frame_lines.unionByName(self.report_body()).withColumn(
            "file_name", file_name
        )

    def write(self, out_dir: str, dispatch_day: date) -> list[str]:
        """Write both documents for each day, overwriting existing files, and return the paths."""
        return write_documents(
            self.bank_file().unionByName(self.report(dispatch_day)), out_dir
        )


def prepare_documents(
    books: Books, day: date | None, settings: Settings = DEFAULT_SETTINGS
) -> Documents:
    """Load and sort the payouts for `day`, or for every settlement day if it is `None`.

    Under constant-width rules, payouts that do not fit a bank record are quarantined in
    `REJECTED_PAYOUTS` and excluded from both documents. Otherwise no table is modified.
    """
    settlements, merchants = books.read_all(SETTLEMENTS, MERCHANTS)
    payouts = payouts_on(settlements, merchants, day)
    if settings.rules.constant_width:
        payouts = _quarantine_invalid_payouts(books, payouts, day)
    payouts = materialise(in_document_order(payouts.drop("merchant_name")), "payouts")
    totals = control_totals(payouts, settlement_days(settlements, day))
    return Documents(books, payouts, totals, settings)


def deskbank_file(
    books: Books, out_dir: str, day: date | None, settings: Settings = DEFAULT_SETTINGS
) -> Documents:
    """Write the bank file for `day`, or for every settlement day if it is `None`."""
    documents = prepare_documents(books, day, settings)
    write_documents(documents.bank_file(), out_dir)
    return documents


def daily_banking_summary(
    books: Books,
    out_dir: str,
    run_day: date,
    day: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> Documents:
    """Write the report and the bank file for `day`, which defaults to `run_day`."""
    documents = prepare_documents(books, day or run_day, settings)
    documents.write(out_dir, run_day)
    return documents


def backfill_documents(
    books: Books, out_dir: str, run_day: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write both documents for every settlement day, and return each day's control totals.

    `dropped` counts the day's settlements that appear in neither document.
    """
    documents = prepare_documents(books, None, settings)
    documents.write(out_dir, run_day)
    booked_counts = (
        books.read(SETTLEMENTS).groupBy("settle_date").agg(F.count("*").alias("booked"))
    )
    return documents.totals.join(booked_counts, "settle_date").select(
        "settle_date",
        bank_file_name(F.col("settle_date"), settings.file_prefix).alias("bank_file"),
        report_file_name(F.col("settle_date"), settings.file_prefix).alias(
            "report_file"
        ),
        "payouts",
        "total_amount",
        F.expr("booked - payouts AS dropped"),
    )


def verify_bank_files(
    books: Books, out_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse the bank files in `out_dir` as the bank would, and reconcile them with the settlements.

    Returns one row per day with payouts in the settlements table or in a file, so both missing and
    unexpected files show as unbalanced. Malformed detail lines are written to `UNREADABLE_LINES`.
    """
    lines = read_documents(books.spark, out_dir, f"{settings.file_prefix}_DS_*.dat")
    details = bank_file.read_details(lines, settings.rules)
    with books.change() as change:
        change.replace(
            UNREADABLE_LINES, details.filter("amount IS NULL").drop("amount")
        )

    file_totals = details.groupBy(
        parse_document_day(F.col("file_name")).alias("settle_date")
    ).agg(
        F.count("*").alias("detail_lines"),
        F.count("amount").alias("readable_lines"),
        F.sum("amount").alias("read_total"),
    )
    booked_totals = (
        payouts_on(*books.read_all(SETTLEMENTS, MERCHANTS), None)
        .groupBy("settle_date")
        .agg(F.sum("total_amount").alias("booked_total"))
    )
    is_balanced = "(detail_lines = readable_lines AND read_total = booked_total) IS TRUE AS balanced"
    return booked_totals.join(file_totals, "settle_date", "full").select(
        "settle_date",
        F.coalesce("detail_lines", F.lit(0)).alias("detail_lines"),
        F.coalesce("readable_lines", F.lit(0)).alias("readable_lines"),
        to_money("read_total").alias("read_total"),
        to_money("booked_total").alias("booked_total"),
        F.expr(is_balanced),
    )


def _quarantine_invalid_payouts(
    books: Books, payouts: DataFrame, day: date | None
) -> DataFrame:
    """Overwrite the rejected payouts for `day`, or for all days, and return the valid payouts."""
    validated = payouts.withColumn("reason", bank_file.rejection_reason())
    rejects = validated.filter("reason IS NOT NULL").select(*REJECTED_PAYOUTS.columns)
    if day is not None:
        other_day_rejects = books.read(REJECTED_PAYOUTS).filter(
            F.col("settle_date") != day
        )
        rejects = rejects.unionByName(other_day_rejects)
    with books.change() as change:
        change.replace(REJECTED_PAYOUTS, rejects)
    return validated.filter("reason IS NULL").drop("reason")
