"""Hand-computed test cases for the history audit, true-up, reversals and unbacked refunds."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest

from tests import may_2018
from tests.support import (
    Stopped,
    count_rows,
    create_df,
    count_spark_jobs,
    stop,
    values,
    write_tables,
)
from tillbook import Books
from tillbook.errors import MasterDataError
from tillbook.operators.corrections import merchant_true_up
from tillbook.plans.corrections import (
    ADJUSTMENTS,
    REVERSALS,
    audit_history,
    reverse_day,
    true_up,
)
from tillbook.plans.settlement import daily_settlement, settle_transactions
from tillbook.queries.fraud import unbacked_refunds
from tillbook.schemas import FEED, LEDGER, MERCHANTS, SETTLEMENTS, TERMINALS
from tillbook.sources.books import Change

MAY_29, MAY_30, MAY_31 = (date(2018, 5, day) for day in (29, 30, 31))


@pytest.fixture
def books_with(spark, tmp_path):
    return lambda **tables: Books.open(
        spark, write_tables(tmp_path, **(may_2018.MASTER_DATA | tables))
    ).fork()


def make_sale(txn_nr, download_date, terminal_id, amount, lodge_ref=None):
    row = {
        "transaction_nr": txn_nr,
        "download_date": download_date,
        "terminal_id": terminal_id,
    }
    return row | {"transaction_amount": amount, "lodge_ref": lodge_ref}


def test_audit_recomputes_past_runs_with_second_precision(books_with):
    start_times = ["2018-05-29 18:00", "2018-05-29 20:00", "2018-05-31 00:00", None]
    successful_runs = [
        (run_id, start, None, "SUCCESS") for run_id, start in enumerate(start_times)
    ]
    books = books_with(
        runs=[*successful_runs, (9, MAY_30, None, "FAIL")],
        ledger=[
            make_sale(1, "2018-01-01", "T1", 4, "any"),
            make_sale(2, "2018-05-29 18:00", "T2", 4),
            make_sale(3, "2018-05-29 18:00:01", "T1", 20),
            make_sale(4, "2018-05-28", "T3", 7.75),
            make_sale(5, None, "T4", 50),
            make_sale(6, "2018-05-31 00:00:01", "T4", 50),
        ],
        settlements=[
            (MAY_29, 1, None, "a", 8),
            *[(MAY_31, 1, None, "b", 20)] * 2,
            (MAY_30, 99, None, None, None),
            (None, 2, None, None, 7.75),
        ],
    )
    assert sorted(audit_history(books).collect()) == [
        (MAY_29, 1, 8, 1, 8, "matched"),
        (MAY_30, 99, 0, 1, 0, "not_due"),
        (MAY_31, 1, 20, 2, 40, "amount_differs"),
        (MAY_31, 2, 7.75, 0, 0, "missed"),
    ]


def test_audit_requires_minimum_settlement_amount(books_with):
    with pytest.raises(MasterDataError):
        audit_history(books_with(settle_parameters=[]))


def test_true_up_deduplicates_transactions_and_uses_amended_amounts(books_with):
    books = books_with(
        ledger=[
            *(make_sale(1, MAY_29, "T1", 10, "a"), make_sale(1, MAY_30, "T1", 9, "a")),
            *(
                make_sale(None, None, "T2", 1, "a"),
                make_sale(None, MAY_30, "T2", 3, "a"),
            ),
            *(make_sale(2, MAY_29, "T3", 8, "b"), make_sale(3, MAY_29, "T3", 99)),
            make_sale(4, MAY_29, "T4", 5, "lost"),
        ],
        feed=[
            make_sale(1, MAY_29, "T1", 12),
            make_sale(1, MAY_29, "T1", None),
            make_sale(4, MAY_29, "T4", None),
        ],
        settlements=[
            *(
                (MAY_30, 1, None, "a", 23),
                (MAY_30, 2, None, "b", 8),
                (None, 2, None, None, 99),
            ),
            *((MAY_30, 4, None, "c", 6), (MAY_30, 99, None, "d", 1)),
        ],
    )
    true_up(books)
    assert sorted(true_up(books).collect()) == [
        (1, 23, 23, 13, 15, -8),
        (2, 8, 8, 8, 8, 0),
        (3, 0, 5, 5, 0, 0),
        (4, 6, 0, 0, 0, -6),
    ]
    assert sorted(books.read(ADJUSTMENTS).collect()) == [(1, -8), (4, -6)]


def test_reversed_day_is_resettled_with_new_references(spark, books_with, monkeypatch):
    existing_settlements = [(MAY_29, 4, None, "old", 1), (MAY_30, 4, None, "old", 1)]
    books = books_with(
        feed=may_2018.TRANSACTIONS,
        ledger=[make_sale(50, MAY_29, "T5", 1, "old")],
        settlements=existing_settlements,
    )
    daily_settlement(books, datetime(2018, 5, 30, 18))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Change, "withdraw_files", stop)
        reverse_day(books, MAY_30)
    books = Books.open(spark, books.root)
    assert (books.read(SETTLEMENTS).count(), books.read(REVERSALS).count()) == (4, 0)

    first_df = reverse_day(books, MAY_30)
    rerun_df = reverse_day(books, MAY_30)
    assert values(first_df.filter("released_ref IS NOT NULL"), "transaction_nr") == [
        1,
        2,
        3,
        5,
    ]
    assert (
        count_rows(first_df, *LEDGER.columns)
        == count_rows(rerun_df, *LEDGER.columns)
        == count_rows(books.read(LEDGER))
    )
    assert values(books.read(REVERSALS), "merchant_id") == [1, 2, 4]
    assert values(books.settled_ledger(), "lodge_ref") == ["old"]
    assert any(
        file.endswith("/ledger.parquet") for file in books.settled_ledger().inputFiles()
    )

    resettled_df = settle_transactions(books, datetime(2018, 6, 1)).settlements
    assert values(resettled_df, "lodge_ref") == ["060120180000003", "060120180000004"]


def test_reversal_scans_once_and_rewrites_only_affected_files(spark, books_with):
    payouts = [
        (date(2018, 5, day), 1, None, f"ref {day:02}", 1) for day in range(1, 31)
    ]
    books = books_with(settlements=payouts)
    job_counts = []
    for day, _, _, lodge_ref, _ in payouts:
        rows = [
            make_sale(day.day, day, "T1", 1, lodge_ref),
            make_sale(-day.day, day, "T1", 1, "other"),
        ]
        with books.change() as change:
            change.append(LEDGER, create_df(spark, LEDGER, rows))
        if day.day in (3, 30):
            fork = books.fork()
            files_before = set(fork.settled_ledger().inputFiles())
            fork.read(SETTLEMENTS)
            job_counts.append(
                count_spark_jobs(spark, lambda: reverse_day(fork, date(2018, 5, 2)))
            )
            assert len(files_before) == 2 * day.day + 1
            assert len(files_before - set(fork.settled_ledger().inputFiles())) == 1
            assert values(fork.open_ledger(), "transaction_nr") == [2]
            assert fork.read(LEDGER).count() == 2 * day.day
    assert job_counts[0] == job_counts[1]


def make_transactions(rows):
    return [
        (txn_nr, None, terminal, card, MAY_29, None, amount)
        for txn_nr, card, terminal, amount in rows
    ]


def test_refund_is_backed_only_by_earlier_purchases_at_same_merchant(spark, tmp_path):
    payments = [
        ("T1", 5),
        ("T3", 50),
        ("T2", -8),
        ("T1", 2),
        ("T1", -2),
        ("T1", -1),
        ("T9", -9),
    ]
    rows = [(txn_nr, "A", *payment) for txn_nr, payment in enumerate(payments)]
    data_dir = write_tables(
        tmp_path, ledger=make_transactions([*rows, rows[0]]), **may_2018.MASTER_DATA
    )
    refunds_df = unbacked_refunds(spark, data_dir).drop("transaction_date")
    assert sorted(refunds_df.collect()) == [
        ("A", 1, 2, -8, 5, 3),
        ("A", 1, 5, -1, 0, 1),
    ]


def test_running_credit_of_skewed_card_carries_across_window_slices(
    spark, as_if_huge, tmp_path
):
    rng = Random(0)
    credit = Counter()
    expected = Counter()
    rows = [(n, rng.choice("AAAAB"), "T1", rng.randint(-9, 8)) for n in range(1_500)]
    for txn_nr, card, _, amount in rows:
        if credit[card] + amount < 0:
            expected[txn_nr, credit[card], -amount - credit[card]] += 1
        credit[card] = max(credit[card] + amount, 0)
    data_dir = write_tables(
        tmp_path, ledger=make_transactions(rows), **may_2018.MASTER_DATA
    )
    refunds_df = unbacked_refunds(spark, data_dir)
    assert count_rows(refunds_df, "transaction_nr", "backed", "unbacked") == expected


def test_deduplication_keeps_first_record_with_extreme_timestamps_and_amounts(
    books_with,
):
    max_amount = Decimal("9999999999999999.99")
    after_min_ts = datetime.min.replace(microsecond=1)
    books = books_with(
        ledger=[
            *(
                make_sale(1, datetime.min, "T1", max_amount, "a"),
                make_sale(1, after_min_ts, "T1", -max_amount, "a"),
            ),
            *(
                make_sale(2, datetime.max, "T3", -max_amount, "b"),
                make_sale(2, datetime.max, "T3", None, "b"),
            ),
            *(
                make_sale(3, datetime.max, "T4", None, "c"),
                make_sale(3, None, "T4", -1, "c"),
            ),
        ]
    )
    true_up_df = merchant_true_up(
        *books.read_all(LEDGER, FEED, SETTLEMENTS, TERMINALS, MERCHANTS)
    )
    assert dict(true_up_df.select("merchant_id", "once_total").collect()) == {
        1: max_amount,
        2: -max_amount,
        3: 0,
    }
