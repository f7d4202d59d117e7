"""Byte-exact tests for the bank file and the report. Names and accounts are fictitious."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests import may_2018
from tests.support import count_rows, session_settings, values, write_tables
from tillbook import CORRECTED, Books, Payer, Settings
from tillbook.errors import MasterDataError
from tillbook.plans import banking
from tillbook.queries import documents as queries
from tillbook.sources.documents import write_documents

DAY = date(2018, 5, 29)
NEXT_DAY = date(2018, 5, 30)
PAYOUT = (DAY, 1, "Old name", "052920180000001", "12.50")
CORRECTED_LAYOUT = Settings(rules=CORRECTED)

BANK_FILE = [
    "0                 01WBC       S/CARD BUS PAYMENTS       038759INVOICES    290518",
    "1123-345000111222 130000001250ALDER KIOSK                     F  052920180000001"
    "032-797   001005SMARTCARD TRANS   00000000",
    "7999-999            000000000000000012.500000012.5                        000001",
]
REPORT = [
    "                            MERCHANT PAYOUTS REPORT                            ",
    "                             DAILY DESKBANK SUMMARY                             ",
    "Date 29-May-2018",
    "Merchant ID   Merchant Name                  Account Number          Debit    Credit",
    "------------- ------------------------------ ----------------- ---------- ----------",
    "1             Alder                           123-345000111222                 12.5",
    "              CARD OPERATOR                   987-765000999888       12.5          ",
    "                                                              ----------  ---------",
    "BALANCE TOTAL                                                        12.5      12.5",
    "Deskbank file name : DEMO_DSREP_29052018.rpt",
    "Dispatch Date      : 30 May 2018",
    "",
    "                          *****  End of Report  *****                          ",
]


@pytest.fixture
def books_with(spark, tmp_path):
    def create_books(settlements, **tables):
        rows = {**may_2018.MASTER_DATA, "settlements": settlements, **tables}
        return Books.open(spark, write_tables(tmp_path / "data", **rows)).fork()

    return create_books


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def read_output_files(out_dir):
    """Return each file's lines keyed by file name, asserting that it ends with a line feed."""
    contents = {file.name: file.read_bytes().decode() for file in out_dir.iterdir()}
    assert all(text.endswith("\n") for text in contents.values())
    return {name: text[:-1].split("\n") for name, text in contents.items()}


def test_summary_overwrites_its_documents_and_preserves_other_files(books_with, out):
    out.mkdir()
    for name in ("DEMO_DS_29052018.dat", "notes.txt"):
        (out / name).write_text("earlier\n" * 99)
    banking.daily_banking_summary(books_with([PAYOUT]), str(out), NEXT_DAY, DAY)
    assert read_output_files(out) == {
        "DEMO_DS_29052018.dat": BANK_FILE,
        "DEMO_DSREP_29052018.rpt": REPORT,
        "notes.txt": ["earlier"] * 99,
    }


def test_summary_defaults_to_run_date_and_handles_no_payouts(books_with, out):
    settings = Settings(payer=Payer(bank="XYZ"), file_prefix="77")
    banking.daily_banking_summary(
        books_with([PAYOUT]), str(out), NEXT_DAY, settings=settings
    )
    header, trailer = read_output_files(out)["77_DS_30052018.dat"]
    assert header[18:23] == "01XYZ"
    assert trailer == "7999-999" + " " * 12 + "0" * 30 + " " * 24 + "0" * 6
    assert len(read_output_files(out)["77_DSREP_30052018.rpt"]) == 12


@pytest.mark.parametrize("accounts", [0, 2])
def test_writes_nothing_without_exactly_one_paying_account(books_with, out, accounts):
    books = books_with(
        [PAYOUT], organisation=may_2018.MASTER_DATA["organisation"] * accounts
    )
    with pytest.raises(MasterDataError, match="exactly one row"):
        banking.backfill_documents(books, str(out), NEXT_DAY)
    assert not out.exists()


def test_corrected_documents_are_fixed_width_and_reject_invalid_payouts(
    books_with, out
):
    merchants = [
        may_2018.MERCHANTS[0],
        (2,),
        (3, "Cedar", "CEDAR NEWS", "111222", "0123456789"),
    ]
    invalid_payouts = [
        (DAY, 1, None, "0" * 18, 1),
        (DAY, 1, None, "a", "-0.01"),
        (DAY, 3, None, "b", 1),
    ]
    books = books_with(
        [PAYOUT, (DAY, 2, None, None, 1), *invalid_payouts], merchants=merchants
    )
    for day in (DAY, DAY, NEXT_DAY):
        banking.daily_banking_summary(books, str(out), day, settings=CORRECTED_LAYOUT)

    _, alder_line, unnamed_line, trailer = read_output_files(out)[
        "DEMO_DS_29052018.dat"
    ]
    assert alder_line.startswith("1123-456000111222 500000001250ALDER")
    assert len(alder_line) == len(unnamed_line) == 122
    assert trailer[30:50] == "0000001350" * 2
    report = read_output_files(out)["DEMO_DSREP_29052018.rpt"]
    assert {len(line) for line in report[5:10]} == {83}
    assert report[10] == "Deskbank file name : DEMO_DS_29052018.dat"
    reasons = values(books.read(banking.REJECTED_PAYOUTS), "reason")
    assert reasons == ["account_too_long", "amount_out_of_range", "lodge_ref_too_long"]


def test_corrected_total_overflow_fails_and_preserves_existing_file(books_with, out):
    books = books_with([(DAY, 1, None, "a", "60000000")] * 2)
    banking.deskbank_file(books, str(out), DAY)
    files_before = read_output_files(out)
    with pytest.raises(
        PySparkException, match="bank file total 12000000000 does not fit"
    ):
        banking.deskbank_file(books, str(out), DAY, CORRECTED_LAYOUT)
    assert read_output_files(out) == files_before


def test_writes_lines_in_order_across_partitions(spark, out):
    lines_df = spark.range(0, 30_000, 1, 5).selectExpr(
        "IF(id % 3 = 0, 'a.txt', 'b.txt') AS file_name",
        "-id AS line_no",
        "'é' || id AS line",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_documents(lines_df, str(out))
    numbers = range(29_999, -1, -1)
    assert read_output_files(out) == {
        "a.txt": [f"é{number}" for number in numbers if number % 3 == 0],
        "b.txt": [f"é{number}" for number in numbers if number % 3],
    }


def test_backfill_is_idempotent_and_preserves_line_order(
    spark, as_if_huge, messy_dir, out
):
    books = Books.open(spark, messy_dir)
    documents = banking.prepare_documents(books, None)
    expected = {}
    for row in (
        documents.bank_file().union(documents.report(DAY)).orderBy("line_no").collect()
    ):
        sanitised_line = row.line.replace("\n", " ").replace("\r", " ")
        expected.setdefault(row.file_name, []).append(sanitised_line)
    for _ in range(2):
        banking.backfill_documents(books, str(out), DAY)
        assert read_output_files(out) == expected


def test_verification_detects_misaligned_altered_and_misnamed_files(books_with, out):
    days = [date(2018, 5, day) for day in (1, 2, 3, 4)]
    books = books_with(
        [(day, 1, None, "a", "12.50") for day in days] + [(days[1], 2, None, "b", 1)],
        merchants=[may_2018.MERCHANTS[0], (2, "Birch", "BIRCH CAFE", "654321", "42")],
    )
    banking.deskbank_file(books, str(out), None)
    altered_file = out / "DEMO_DS_03052018.dat"
    # Deliberately tamper with the amount.
    altered_file.write_text(
        altered_file.read_text().replace("0000001250", "0000091250")
    )
    (out / "DEMO_DS_04052018.dat").rename(out / "DEMO_DS_29052018.dat")

    result_df = banking.verify_bank_files(books, str(out))
    assert sorted(
        count_rows(
            result_df, "settle_date", "detail_lines", "readable_lines", "balanced"
        )
    ) == [
        (days[0], 1, 1, True),
        (days[1], 2, 1, False),
        (days[2], 1, 1, False),
        (days[3], 0, 0, False),
        (DAY, 1, 1, False),
    ]
    assert values(books.read(banking.UNREADABLE_LINES), "file_name") == [
        "DEMO_DS_02052018.dat"
    ]


def test_summary_query_applies_settings(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "data", settlements=[PAYOUT], **may_2018.MASTER_DATA
    )
    settings = Settings(CORRECTED, file_prefix="ACME", report_title="OWN TITLE")
    queries.daily_banking_summary(
        spark, data_dir, DAY, out_dir=str(out), settings=settings
    )
    assert "OWN TITLE" in read_output_files(out)["ACME_DSREP_29052018.rpt"][0]
    assert read_output_files(out)["ACME_DS_29052018.dat"][1].startswith("1123-456")
