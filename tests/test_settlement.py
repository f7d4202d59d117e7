"""Tests for exactly-once settlement: minimum amount, month end, daily run guard and recovery."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests import may_2018
from tests.messy_tables import generate_messy_tables
from tests.support import (
    Stopped,
    create_arrow_table,
    count_rows,
    create_df,
    stop,
    values,
    write_tables,
)
from tillbook import CLASSIC, CORRECTED, Books
from tillbook.errors import MasterDataError
from tillbook.plans import close, replay, settlement
from tillbook.plans.housekeeping import append_rows
from tillbook.plans.settlement import daily_settlement, settle_transactions
from tillbook.schemas import ABNORMAL_ACCOUNTS, FEED, LEDGER, RUNS, SETTLEMENTS

EVENING = datetime(2018, 5, 30, 18)


@pytest.fixture
def books_with(spark, tmp_path):
    def create_books(**overrides):
        tables = {**may_2018.MASTER_DATA, "feed": may_2018.TRANSACTIONS, **overrides}
        return Books.open(spark, write_tables(tmp_path / "data", **tables)).fork()

    return create_books


def payouts(result):
    rows = result.settlements.collect()
    return sorted(
        (row.merchant_id, str(row.total_amount), row.lodge_ref) for row in rows
    )


def read_run_log(books):
    runs = books.read(RUNS).orderBy("run_id").collect()
    return [
        (run.run_id, run.outcome, run.remarks, run.run_end is not None) for run in runs
    ]


@pytest.mark.parametrize(
    ("rules", "merchants"), [(CLASSIC, [1, 2]), (CORRECTED, [1, 2, 3])]
)
def test_only_corrected_rules_waive_month_end_minimum_after_midnight(
    books_with, rules, merchants
):
    result = daily_settlement(books_with(), datetime(2018, 5, 31, 18), rules)
    assert values(result.settlements, "merchant_id") == merchants


def test_month_end_requires_no_minimum_and_skips_non_positive_balances(books_with):
    amounts = [
        ("T1", 5),
        ("T2", -5),
        ("T3", -1),
        ("T4", "0.01"),
        ("T4", None),
        ("T5", None),
    ]
    ledger = [
        {"terminal_id": terminal, "transaction_amount": amount}
        for terminal, amount in amounts
    ]
    books = books_with(ledger=ledger, settle_parameters=[])
    result = settle_transactions(books, datetime(2018, 5, 31))
    assert payouts(result) == [(3, "0.01", "053120180000001")]
    assert values(books.open_ledger(), "terminal_id") == ["T1", "T2", "T3", "T5"]


def test_null_minimum_succeeds_with_no_payouts(books_with):
    books = books_with(settle_parameters=[("DMIN", None)])
    assert payouts(daily_settlement(books, EVENING)) == []
    assert values(books.read(RUNS), "outcome") == ["SUCCESS"]


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        ({"settle_parameters": [("dmin", 1)]}, "DMIN is missing"),
        ({"settle_parameters": [("DMIN", 1), ("DMIN", 1)]}, "DMIN is repeated"),
        ({"terminals": [("T1", 1), ("T1", 2)]}, "terminal T1 is listed 2 times"),
        ({"merchants": may_2018.MERCHANTS[:1] * 2}, "merchant 1 is listed 2 times"),
        (
            {"settlements": [("2018-05-01", 1, "Alder", "050120189999998", 1)]},
            "does not fit 7",
        ),
    ],
)
def test_invalid_master_data_or_counter_overflow_fails_before_payout(
    books_with, tables, message
):
    books = books_with(ledger=may_2018.TRANSACTIONS, **tables)
    with pytest.raises((MasterDataError, PySparkException), match=message):
        settle_transactions(books, EVENING)
    assert books.read(SETTLEMENTS).count() == len(tables.get("settlements", []))
    assert books.settled_ledger().isEmpty()
    assert read_run_log(books) == [(1, "FAIL", "Run not completed", False)]


def test_counter_continues_across_years_and_reference_widths(books_with):
    existing_refs = ["123120170000040", "010220180000000041", "M10320180000999"]
    books = books_with(
        settlements=[(None, 1, None, lodge_ref, 1) for lodge_ref in existing_refs]
    )
    result = daily_settlement(books, EVENING)
    assert values(result.settlements, "lodge_ref") == [
        "053020180000042",
        "053020180000043",
    ]


def test_uncommitted_writes_are_not_visible_and_retry_pays_exactly_once(
    spark, books_with
):
    root = books_with(ledger=may_2018.TRANSACTIONS).root

    def assert_uncommitted_then_fail(result):
        assert result.settlements.count() == 2
        assert Books.open(spark, root).read(SETTLEMENTS).isEmpty()
        stop()

    with pytest.raises(Stopped):
        settle_transactions(
            Books.open(spark, root), EVENING, approve=assert_uncommitted_then_fail
        )
    for minutes in (30, 60):
        settle_transactions(
            Books.open(spark, root), EVENING + timedelta(minutes=minutes)
        )

    books = Books.open(spark, root)
    assert values(books.read(SETTLEMENTS), "total_amount") == [
        Decimal("8.75"),
        Decimal("12.50"),
    ]
    assert values(books.settled_ledger(), "transaction_nr") == [1, 2, 3, 5]
    assert read_run_log(books) == [
        (1, "FAIL", "Run not completed", False),
        (2, "SUCCESS", "Successfully Settled", True),
        (3, "FAIL", "Already settled earlier today", True),
    ]


def test_open_ledger_does_not_scan_previously_settled_files(books_with):
    books = books_with(ledger=may_2018.TRANSACTIONS)
    history_files = set(books.read(LEDGER).inputFiles())
    history_files |= set(settle_transactions(books, EVENING).stamped.inputFiles())
    settle_transactions(books, EVENING + timedelta(days=1))
    assert history_files.isdisjoint(books.open_ledger().inputFiles())
    assert history_files <= set(books.read(LEDGER).inputFiles())


def test_month_to_date_excludes_prior_months_and_null_dates(books_with):
    timestamps = ["2018-04-30 23:59:59", "2018-05-01", "2019-01-01", None]
    feed = [(nr, None, "T1", None, ts, None, 4) for nr, ts in enumerate(timestamps)]
    books = books_with(feed=feed)
    result = settlement.month_to_date_settlement(books, EVENING)
    assert payouts(result) == [(1, "8.00", "053020180000000001")]
    assert values(books.open_ledger(), "transaction_nr") == [0, 3]
    assert books.read(RUNS).isEmpty()
    assert payouts(settle_transactions(books, EVENING)) == [
        (1, "8.00", "053020180000002")
    ]


def test_pending_settlements_are_updated_and_only_first_is_assigned_transactions(
    books_with,
):
    completed = (date(2018, 5, 1), 2, "Birch", "050120180000005", 3)
    pending = [(None, 1, "Alder", "", 12), (None, 1, "Alder", None, 5)]
    books = books_with(ledger=may_2018.TRANSACTIONS, settlements=[completed, *pending])
    settlement.finish_pending_settlements(books, EVENING.date())
    assert sorted(books.read(SETTLEMENTS).collect()) == [
        completed,
        (EVENING.date(), 1, "Alder", "053020180000006", 5),
        (EVENING.date(), 1, "Alder", "053020180000007", 12),
    ]
    assert values(books.settled_ledger(), "lodge_ref") == ["053020180000006"] * 2


CLOSE_STAGES = ["complete_run", "prepare_documents", "refresh_findings"]


@pytest.fixture
def stopped_close(spark, books_with, tmp_path, monkeypatch, stage):
    null_key_row = (None, None, "T5", None, None, None, 1)
    root = books_with(feed=[*may_2018.TRANSACTIONS, null_key_row]).root
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(close, stage, stop)
        close.end_of_day_close(Books.open(spark, root), EVENING, str(tmp_path / "out"))
    return Books.open(spark, root)


def assert_outputs_complete(books, out_dir, days):
    assert values(books.read(ABNORMAL_ACCOUNTS), "transaction_nr") == [4, 6]
    assert {file.name for file in out_dir.iterdir()} == {
        name for day in days for name in (f"DEMO_DSREP_{day}.rpt", f"DEMO_DS_{day}.dat")
    }
    contents = "".join(file.read_text() for file in out_dir.glob("*.dat"))
    assert [
        contents.count(ref) for ref in values(books.read(SETTLEMENTS), "lodge_ref")
    ] == [1, 1]


@pytest.mark.parametrize("stage", CLOSE_STAGES)
def test_interrupted_close_recovers_on_same_day(stopped_close, tmp_path):
    retry_ts = EVENING + timedelta(hours=1)
    summary = close.end_of_day_close(
        stopped_close, retry_ts, str(tmp_path / "out")
    ).head()
    assert summary == (
        EVENING.date(),
        10,
        2,
        4,
        Decimal("21.25"),
        6,
        Decimal("13.50"),
        2,
    )
    assert stopped_close.read(LEDGER).count() == 10
    assert_outputs_complete(stopped_close, tmp_path / "out", ["30052018"])


@pytest.mark.parametrize("stage", CLOSE_STAGES)
def test_interrupted_close_recovers_on_next_day(stopped_close, tmp_path, stage):
    retry_ts = datetime(2018, 5, 31, 0, 30)
    summary = close.end_of_day_close(
        stopped_close, retry_ts, str(tmp_path / "out")
    ).head()
    n_paid, n_rows, amount = (
        (2, 4, Decimal("21.25")) if stage == "complete_run" else (0, 0, 0)
    )
    assert summary == (
        retry_ts.date(),
        1,
        n_paid,
        n_rows,
        amount,
        7,
        Decimal("14.50"),
        n_paid,
    )
    assert_outputs_complete(stopped_close, tmp_path / "out", ["30052018", "31052018"])


def test_run_just_before_midnight_blocks_only_same_day_runs(books_with):
    books = books_with(ledger=may_2018.TRANSACTIONS)
    end_of_day = datetime(2018, 5, 29, 23, 59, 59)
    for run_ts in (end_of_day, end_of_day):
        settle_transactions(books, run_ts)
    settle_transactions(books, EVENING, end_ts=EVENING + timedelta(minutes=10))
    assert sorted(count_rows(books.read(RUNS), "run_id", "run_end", "outcome")) == [
        (1, end_of_day, "SUCCESS"),
        (2, end_of_day, "FAIL"),
        (3, EVENING + timedelta(minutes=10), "SUCCESS"),
    ]


def test_manually_appended_rows_override_cached_counter(spark, books_with):
    books = books_with()
    daily_settlement(books, EVENING)
    assert books.notes(SETTLEMENTS) == {"counter": 2}
    append_rows(
        books,
        SETTLEMENTS,
        create_df(spark, SETTLEMENTS, [{"lodge_ref": "053020180000009"}]),
    )
    month_end_result = daily_settlement(books, datetime(2018, 5, 31))
    assert payouts(month_end_result) == [(3, "0.50", "053120180000010")]


@pytest.mark.parametrize(("rules", "hour"), [(CLASSIC, 0), (CORRECTED, 3)])
def test_replay_matches_sequential_daily_runs(spark, tmp_path, rules, hour):
    tables = generate_messy_tables(seed=2)
    tables["runs"].append((9, "2024-01-30 10:00", "2024-01-30 10:05", "SUCCESS", None))
    feed = create_arrow_table(FEED, tables["feed"]).to_pylist()
    start_ts = datetime(2024, 1, 29, hour)

    daily_books = Books.open(spark, str(tmp_path / "growing")).fork()
    for run_ts in (start_ts + timedelta(days=offset) for offset in range(4)):
        available_rows = [
            row for row in feed if (row["download_date"] or run_ts) <= run_ts
        ]
        write_tables(tmp_path / "growing", **{**tables, "feed": available_rows})
        daily_settlement(daily_books, run_ts, rules)

    replayed_books = Books.open(
        spark, write_tables(tmp_path / "whole", **tables)
    ).fork()
    replay.replay_settlement(replayed_books, start_ts, 4, rules)
    for table in (LEDGER, SETTLEMENTS):
        assert count_rows(replayed_books.read(table)) == count_rows(
            daily_books.read(table)
        )
    assert read_run_log(replayed_books) == read_run_log(daily_books)


def test_interrupted_replay_resumes_from_first_incomplete_day(
    spark, messy_dir, monkeypatch
):
    start_ts = datetime(2024, 1, 28)
    baseline_books = Books.open(spark, messy_dir).fork()
    expected = count_rows(replay.replay_settlement(baseline_books, start_ts, 6))

    root = Books.open(spark, messy_dir).fork().root
    side_effects = iter([replay.record_runs, stop])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(replay, "record_runs", lambda *args: next(side_effects)(*args))
        replay.replay_settlement(
            Books.open(spark, root), start_ts, 6, days_per_change=3
        )
    resumed_books = Books.open(spark, root)
    assert len(read_run_log(resumed_books)) == len(read_run_log(baseline_books)) - 3

    assert count_rows(replay.replay_settlement(resumed_books, start_ts, 6)) == expected
    assert count_rows(resumed_books.read(LEDGER)) == count_rows(
        baseline_books.read(LEDGER)
    )
    assert read_run_log(resumed_books) == read_run_log(baseline_books)
