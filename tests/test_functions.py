"""Tests for formatting and parsing amounts, accounts, references and dates."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook import CORRECTED, Settings
from tillbook.functions import banking, dates, money, text
from tillbook.schemas import MONEY

DAY = date(2018, 5, 9)


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).head())


def amount(value):
    return F.lit(value and Decimal(value)).cast(MONEY)


def string(value):
    return F.lit(value).cast("string")


def test_format_amount_strips_redundant_zeros(evaluate):
    expected = {
        "12.50": "12.5",
        "100": "100",
        "0.50": ".5",
        "-0.05": "-.05",
        "0": "0",
        None: None,
    }
    assert evaluate(*(money.format_amount(amount(v)) for v in expected)) == [
        *expected.values()
    ]


def test_format_cents_is_exact_zero_padded_and_truncated(evaluate):
    expected = {
        "0.29": "0000000029",
        "-5": "000000-500",
        "9999999999999999.99": "9999999999",
    }
    assert evaluate(*(money.format_cents(amount(v)) for v in expected)) == [
        *expected.values()
    ]


@pytest.mark.parametrize(
    ("bsb", "account", "classic", "corrected"),
    [
        ("123456", "000111222", "123-345000111222", "123-456000111222"),
        ("1234", "42", "123-3442", "123-4         42"),
        (None, None, "-", "   -            "),
    ],
)
def test_format_account(evaluate, bsb, account, classic, corrected):
    parts = string(bsb), string(account)
    formatted = banking.format_account(*parts), banking.format_account(
        *parts, CORRECTED
    )
    assert evaluate(*formatted) == [classic, corrected]


def test_lodge_ref_encodes_date_and_round_trips_counter(evaluate):
    short, long = (
        banking.format_lodge_ref(F.lit(DAY), F.lit(42), width) for width in (7, 10)
    )
    assert evaluate(short, long) == ["050920180000042", "050920180000000042"]
    assert evaluate(
        banking.parse_lodge_counter(short), banking.parse_lodge_counter(long)
    ) == [42, 42]


def test_parse_lodge_counter_returns_null_for_malformed_refs(evaluate):
    malformed = [
        "M50920180000042",
        "050920180000042\n",
        "0" * 16,
        "05092018-000042",
        None,
    ]
    assert set(
        evaluate(*(banking.parse_lodge_counter(string(ref)) for ref in malformed))
    ) == {None}


def test_center_text_rounds_padding_down_and_never_truncates(evaluate):
    centred = (text.center_text(title, 8) for title in ("abc", "🍵🍵", "far too long"))
    assert evaluate(*centred) == ["  abc  ", "   🍵🍵   ", "far too long"]


def test_date_and_file_name_formats(evaluate):
    day = F.lit(DAY)
    assert evaluate(
        *(dates.format_day(day, format_name) for format_name in dates.DATE_FORMATS)
    ) == [
        "05092018",
        "09052018",
        "090518",
        "09-May-2018",
        "09 May 2018",
    ]
    file_names = banking.bank_file_name(day, "X"), banking.report_file_name(day, "X")
    assert evaluate(*file_names) == ["X_DS_09052018.dat", "X_DSREP_09052018.rpt"]


@pytest.mark.parametrize("day_text", ["09-May-2018", "9-MAY-2018", "09-may-2018"])
def test_parse_day_is_case_insensitive(day_text):
    assert dates.parse_day(day_text) == DAY


@pytest.mark.parametrize(
    "day_text", ["30-Feb-2018", "2018-05-09", "09-Mai-2018", "9-May-18", ""]
)
def test_parse_day_rejects_invalid_dates(day_text):
    with pytest.raises(ValueError, match="day"):
        dates.parse_day(day_text)


@pytest.mark.parametrize("prefix", ["../up", "_hidden", "", "a b"])
def test_settings_reject_unsafe_file_prefix(prefix):
    with pytest.raises(ValueError, match="file name"):
        Settings(file_prefix=prefix)
