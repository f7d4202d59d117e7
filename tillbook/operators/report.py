"""The daily summary report: a credit line per payout, balanced by the payer's debit.

Each function returns `settle_date`, `line_no` and `line`, for any number of days. `totals` holds
the daily control totals, and `payouts` must be numbered in document order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.banking import bank_file_name, format_account, report_file_name
from tillbook.functions.dates import format_day
from tillbook.functions.money import format_amount
from tillbook.functions.text import center_text, align_left, concat_fields, align_right
from tillbook.operators.payouts import Account
from tillbook.settings import DEFAULT_SETTINGS, Rules, Settings

_HEADER_LINES = 5
_TOTALS_LINES = 3


def report_header(
    totals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the header: two centred titles, the settlement date and underlined column headings."""
    headings = concat_fields(
        align_left("Merchant ID", 14),
        align_left("Merchant Name", 31),
        align_left("Account Number", 18),
        align_right("Debit", 11),
        align_right("Credit", 10),
    )
    return _lines_after(
        totals,
        F.lit(0),
        center_text(settings.report_title),
        center_text("DAILY DESKBANK SUMMARY"),
        concat_fields("Date ", format_day(F.col("settle_date"), "report")),
        headings,
        concat_fields(" ".join("-" * width for width in (13, 30, 17, 10, 10))),
    )


def report_merchant_lines(
    payouts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one credit line for each payout."""
    payee = Account(F.col("last_name"), F.col("bank_bsb"), F.col("bank_account"))
    line = concat_fields(
        align_left(F.col("merchant_id").cast("string"), 13),
        " ",
        _format_party(payee, settings.rules),
        " " * 11,
        _amount(10, settings.rules),
    )
    line_no = F.col("position") + _HEADER_LINES
    return payouts.select("settle_date", line_no.alias("line_no"), line.alias("line"))


def report_totals(
    totals: DataFrame, payer: Account, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the totals section: the payer's debit line, a separator and the balance total line."""
    debit = _amount(11, settings.rules)
    credit = _amount(10, settings.rules)
    return _lines_after(
        totals,
        F.col("payouts") + _HEADER_LINES,
        concat_fields(" " * 14, _format_party(payer, settings.rules), debit, " " * 10),
        concat_fields(" " * 62, "-" * 10, " " * 2, "-" * 9),
        concat_fields(align_left("BALANCE TOTAL", 62), debit, credit),
    )


def report_footer(
    totals: DataFrame, dispatch_day: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the footer: the file name, the dispatch date and the end-of-report marker."""
    build_file_name = (
        bank_file_name if settings.rules.footer_names_bank_file else report_file_name
    )
    return _lines_after(
        totals,
        F.col("payouts") + _HEADER_LINES + _TOTALS_LINES,
        concat_fields(
            "Deskbank file name : ",
            build_file_name(F.col("settle_date"), settings.file_prefix),
        ),
        concat_fields(
            "Dispatch Date      : ", format_day(F.lit(dispatch_day), "dispatch")
        ),
        concat_fields(""),
        center_text("*****  End of Report  *****"),
    )


def report_body(
    payouts: DataFrame,
    totals: DataFrame,
    payer: Account,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the report body: the merchant credit lines and the totals section."""
    return report_merchant_lines(payouts, settings).unionByName(
        report_totals(totals, payer, settings)
    )


def report_frame(
    totals: DataFrame, dispatch_day: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the header and footer lines."""
    footer = report_footer(totals, dispatch_day, settings)
    return report_header(totals, settings).unionByName(footer)


def _format_party(account: Account, rules: Rules) -> Column:
    return concat_fields(
        align_left(account.title, 31, fill_null=rules.constant_width),
        " ",
        align_left(format_account(account.bsb, account.number, rules), 16),
    )


def _amount(width: int, rules: Rules) -> Column:
    """Right-align the amount to `width`. Corrected rules let it overflow instead of truncating."""
    formatted = format_amount(F.col("total_amount"))
    aligned = align_right(formatted, width)
    if rules.constant_width:
        return F.when(F.length(formatted) > width, formatted).otherwise(aligned)
    return aligned


def _lines_after(totals: DataFrame, line_offset: Column, *lines: Column) -> DataFrame:
    exploded = totals.select("*", F.posexplode(F.array(*lines)).alias("_index", "line"))
    line_no = (line_offset + F.col("_index") + 1).cast("bigint")
    return exploded.select("settle_date", line_no.alias("line_no"), "line")
