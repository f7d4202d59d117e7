"""Render and parse the records of the fixed-width payment file sent to the bank.

Each rendering function returns `settle_date`, `line_no` and `line`, for any number of days.
`totals` holds the daily control totals, and `payouts` are in document order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.banking import (
    ACCOUNT_WIDTH,
    LODGE_REF_WIDTH,
    TITLE_WIDTH,
    format_account,
)
from tillbook.functions.dates import format_day
from tillbook.functions.money import CENTS_WIDTH, cents, format_amount, format_cents
from tillbook.functions.text import (
    is_digits,
    align_left,
    concat_fields,
    zero_pad,
    zero_pad_or_fail,
)
from tillbook.schemas import MONEY
from tillbook.settings import DEFAULT_SETTINGS, Rules, Settings

# Record types, followed by the transaction codes used in detail records.
HEADER = "0"
DETAIL = "1"
TRAILER = "7"
DEBIT = "13"
CREDIT = "50"

# 1-based positions in a detail record of the space-prefixed transaction code and the cents amount.
_CODE_POSITION = 18
_CENTS_POSITION = 21


def deskbank_header(
    totals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Render the header record with the payer and settlement date."""
    payer = settings.payer
    line = concat_fields(
        HEADER,
        " " * 17,
        "01",
        align_left(payer.bank, 10),
        align_left(payer.name, 26),
        payer.user_id,
        align_left(payer.description, 12),
        format_day(F.col("settle_date"), "bank_header"),
    )
    return _lines(totals, F.lit(1), line)


def deskbank_details(
    payouts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Render one detail record per payout."""
    rules, payer = settings.rules, settings.payer
    line = concat_fields(
        DETAIL,
        format_account(F.col("bank_bsb"), F.col("bank_account"), rules),
        " ",
        _transaction_code(rules),
        format_cents(F.col("total_amount")),
        align_left(F.col("account_title"), TITLE_WIDTH, fill_null=rules.constant_width),
        align_left("F", 3),
        align_left(F.col("lodge_ref"), LODGE_REF_WIDTH, fill_null=rules.constant_width),
        payer.trace_branch,
        payer.trace_account.rjust(ACCOUNT_WIDTH),
        align_left(payer.remitter, 18),
        "0" * 8,
    )
    return _lines(payouts, F.col("position") + 1, line)


def deskbank_trailer(
    totals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Render the trailer record with the credit and debit totals and the payout count."""
    rules = settings.rules
    amount = (cents if rules.trailer_in_cents else format_amount)(F.col("total_amount"))
    count = F.col("payouts")
    if rules.constant_width:
        amount = zero_pad_or_fail(amount, CENTS_WIDTH, "bank file total")
        count = zero_pad_or_fail(count, 6, "bank file count")
    else:
        amount = zero_pad(amount, CENTS_WIDTH)
        count = zero_pad(count, 6)
    line = concat_fields(
        TRAILER, "999-999", " " * 12, "0" * CENTS_WIDTH, amount, amount, " " * 24, count
    )
    return _lines(totals, F.col("payouts") + 2, line)


def deskbank_lines(
    payouts: DataFrame, totals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Render all records of each day's file. Days without payouts get only a header and trailer."""
    return (
        deskbank_header(totals, settings)
        .unionByName(deskbank_details(payouts, settings))
        .unionByName(deskbank_trailer(totals, settings))
    )


def rejection_reason() -> Column:
    """Return the reason a payout does not fit a fixed-width record, or null if it fits."""
    return (
        F.when(F.length("lodge_ref") > LODGE_REF_WIDTH, "lodge_ref_too_long")
        .when(F.length("bank_account") > ACCOUNT_WIDTH, "account_too_long")
        .when(
            ~cents(F.col("total_amount")).between(0, 10**CENTS_WIDTH - 1),
            "amount_out_of_range",
        )
    )


def read_details(lines: DataFrame, rules: Rules) -> DataFrame:
    """Return the detail records with `amount` parsed as the bank would, or null if unparseable."""
    code = F.substring("line", _CODE_POSITION, _CENTS_POSITION - _CODE_POSITION)
    digits = F.substring("line", _CENTS_POSITION, CENTS_WIDTH)
    is_parseable = (code == f" {_transaction_code(rules)}") & is_digits(
        digits, CENTS_WIDTH
    )
    amount = F.when(is_parseable, digits.try_cast(MONEY) / 100).cast(MONEY)
    return lines.filter(F.col("line").startswith(DETAIL)).withColumn("amount", amount)


def _transaction_code(rules: Rules) -> str:
    return CREDIT if rules.credit_code else DEBIT


def _lines(df: DataFrame, line_no: Column, line: Column) -> DataFrame:
    return df.select(
        "settle_date", line_no.cast("bigint").alias("line_no"), line.alias("line")
    )
