"""End-to-end CLI tests, from initialising the books to closing a day."""

import pytest

from tests import may_2018
from tests.support import values, write_tables
from tillbook import Books, cli
from tillbook.errors import SchemaError
from tillbook.schemas import LEDGER, SETTLEMENTS


@pytest.fixture
def tillbook(spark):
    return lambda *args: cli.run(spark, cli.parse_arguments([str(arg) for arg in args]))


@pytest.fixture
def books(tillbook, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", feed=may_2018.TRANSACTIONS, **may_2018.MASTER_DATA
    )
    for name in ("ledger", "settlements", "runs", "audit_log"):
        (tmp_path / "data" / f"{name}.parquet").unlink()
    tillbook("init", data_dir, tmp_path / "books")
    return tmp_path / "books"


def test_closes_first_day_with_only_feed_and_master_data(
    spark, tillbook, books, tmp_path
):
    out_dir = tmp_path / "out"
    options = ["--corrected", "--file-prefix", "ACME"]
    tillbook("close-day", books, out_dir, "--at", "2018-05-31T18:00", *options)
    assert len((out_dir / "ACME_DS_31052018.dat").read_text().splitlines()) == 5

    tillbook("verify", books, out_dir, "--save", tmp_path / "verified", *options)
    assert values(spark.read.parquet(str(tmp_path / "verified")), "balanced") == [True]


def test_query_is_dry_run_on_live_books(spark, tillbook, books, capsys):
    tillbook("stream", books, "ingest")
    tillbook("query", books, "daily_settlement")
    assert "Alder" in capsys.readouterr().out
    live_books = Books.open(spark, str(books))
    assert (live_books.read(LEDGER).count(), live_books.read(SETTLEMENTS).count()) == (
        9,
        0,
    )


def test_day_summary_commits_loaded_rows(spark, tillbook, books, capsys):
    tillbook("day-summary", books, "28-may-2018")
    assert "12.50" in capsys.readouterr().out
    assert Books.open(spark, str(books)).read(LEDGER).count() == 9


def test_settle_reverse_and_true_up_leave_ledger_unsettled(spark, tillbook, books):
    tillbook("load-and-check", books)
    tillbook("settle", books, "--at", "2018-05-30T18:00", "--end", "2018-05-30T18:10")
    tillbook("reverse", books, "2018-05-30")
    tillbook("true-up", books)
    live_books = Books.open(spark, str(books))
    assert (live_books.open_ledger().count(), live_books.read(SETTLEMENTS).count()) == (
        9,
        0,
    )


def test_init_creates_nothing_when_data_dir_is_missing(tillbook, tmp_path):
    with pytest.raises(SchemaError, match="feed not found"):
        tillbook("init", tmp_path / "dtaa", tmp_path / "books")
    assert not (tmp_path / "books").exists()


def test_query_accepts_typed_options(tillbook, books, capsys):
    tillbook(
        "query", books, "daily_settlement", "run_ts=2018-05-31T18:00", "rules=corrected"
    )
    assert "053120180000003" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("words", "hint"),
    [
        (["nonsense"], "carried_forward"),
        (["card_transactions", "card=A"], "takes card_id, not card"),
        (["audit_sample", "interval=often"], "'often' is no value for interval"),
    ],
)
def test_invalid_query_exits_with_hint(capsys, words, hint):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["query", "books", *words])
    assert hint in capsys.readouterr().err


def test_individual_commands_run_in_sequence(tillbook, books, tmp_path, capsys):
    for command, *args, expected_output in (
        ("validate", "bad_card"),
        ("replay", "--at", "2018-05-28", "--days", 2, "052920180000001"),
        ("load", "T9"),
        ("month-to-date", "--at", "2018-05-30", "053020180000000002"),
        ("settle", "--at", "2018-05-31", "053120180000003"),
        ("daily", "--at", "2018-05-31T18:00", "lodge_ref"),
        ("finish-pending", "stamped_total"),
        ("compact", "runs", ""),
        ("read", "runs", "Already settled earlier today"),
        ("documents", tmp_path / "out", "--day", "2018-05-29", "12.50"),
        ("backfill", tmp_path / "out", "DEMO_DS_31052018.dat"),
        ("fraud", "account"),
        ("fraud", "--keep-history", "account"),
        ("compact", "ledger_history", ""),
        ("read", "ledger_history", "2018-05-28"),
        ("block-cards", "listed_at"),
        ("archive", "2018-05-30"),
        ("log", "Month closed", "Month closed"),
        ("reset", "next_counter"),
    ):
        tillbook(command, books, *args)
        assert expected_output in capsys.readouterr().out, command
