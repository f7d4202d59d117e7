"""Column expressions for lodgement references, account numbers and daily file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.dates import DATE_FORMATS, format_day
from tillbook.functions.text import (
    is_digits,
    align_left,
    concat_fields,
    align_right,
    zero_pad_or_fail,
)
from tillbook.settings import CLASSIC, Rules

# A lodgement reference is an 8-digit date followed by a short or long counter.
DAY_DIGITS = 8
SHORT_COUNTER = 7
LONG_COUNTER = 10

# Bank record field widths for the reference, account number and account title.
LODGE_REF_WIDTH = 15
ACCOUNT_WIDTH = 9
TITLE_WIDTH = 32


def format_lodge_ref(
    day: Column, counter: Column, width: int = SHORT_COUNTER
) -> Column:
    """Format a payout's lodgement reference. Fail the job if the counter exceeds `width` digits."""
    digits = zero_pad_or_fail(counter, width, "lodgement counter")
    return F.concat(format_day(day, "lodge_ref"), digits)


def is_valid_lodge_ref(lodge_ref: Column) -> Column:
    return is_digits(lodge_ref, DAY_DIGITS + SHORT_COUNTER, DAY_DIGITS + LONG_COUNTER)


def parse_lodge_counter(lodge_ref: Column) -> Column:
    """Extract the counter from a lodgement reference, or return null if it is malformed."""
    digits = F.substring(lodge_ref, DAY_DIGITS + 1, LONG_COUNTER)
    return F.when(is_valid_lodge_ref(lodge_ref), digits.try_cast("bigint"))


def format_account(bsb: Column, account: Column, rules: Rules = CLASSIC) -> Column:
    """Format a hyphenated branch code followed by the account number. The result is never null.

    The classic format repeats the third digit and drops the sixth: `123456` becomes `123-345`.
    """
    bank = F.substring(bsb, 1, 3)
    branch = F.substring(bsb, 4 if rules.whole_branch_code else 3, 3)
    if rules.constant_width:
        bank = align_left(bank, 3, fill_null=True)
        branch = align_left(branch, 3, fill_null=True)
        account = align_right(account, ACCOUNT_WIDTH, fill_null=True)
    return concat_fields(bank, "-", branch, account)


def bank_file_name(day: Column, prefix: str) -> Column:
    return concat_fields(f"{prefix}_DS_", format_day(day, "file_name"), ".dat")


def report_file_name(day: Column, prefix: str) -> Column:
    return concat_fields(f"{prefix}_DSREP_", format_day(day, "file_name"), ".rpt")


def parse_document_day(file_name: Column) -> Column:
    """Parse the date from a bank file or report name, or return null if there is none."""
    digits = F.regexp_extract(file_name, r"_([0-9]{8})\.[a-z]+$", 1)
    return F.try_to_date(digits, DATE_FORMATS["file_name"])
