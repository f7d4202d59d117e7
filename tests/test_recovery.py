"""Tests for missing value recovery against hand-computed cases and a fixed-point reference."""

from collections import Counter
from itertools import pairwise
from random import Random

from tests import may_2018
from tests.support import assert_matches_sql, count_rows, write_tables
from tests.test_reports_by_hand import jan, sales
from tillbook.queries.corrections import missing_value_recovery
from tillbook.queries.corrections_sql import MISSING_VALUE_RECOVERY

FILLED_COLUMNS = ("transaction_nr", "filled_old", "filled_amount", "filled_new")


def history(card_id, transactions, first_number=0):
    rows = (
        (card_id, jan(2, 9), number, *txn)
        for number, txn in enumerate(transactions, first_number)
    )
    return sales("card at nr old amount new", *rows)


def reference_recovery(transactions, first_number):
    rows = [
        [old, amount, None if new == -1 else new] for old, amount, new in transactions
    ]
    incomplete_indices = [index for index, row in enumerate(rows) if None in row]
    snapshot = None
    while rows != snapshot:
        snapshot = [list(row) for row in rows]
        for row in rows:
            if row.count(None) == 1:
                old, amount, new = (value or 0 for value in row)
                row[row.index(None)] = [new + amount, old - new, old - amount][
                    row.index(None)
                ]
        for previous_row, next_row in pairwise(rows):
            if previous_row[2] is None:
                previous_row[2] = next_row[0]
            elif next_row[0] is None:
                next_row[0] = previous_row[2]
    return Counter((first_number + index, *rows[index]) for index in incomplete_indices)


def test_fills_run_of_missing_balances_from_nearest_end(spark, tmp_path):
    transactions = [
        (50, 1, None),
        *[(None, 2, -1)] * 3,
        (20, None, None),
        (None, None, None),
        (7, 1, 6),
    ]
    data_dir = write_tables(tmp_path, ledger=history("A", transactions))
    assert sorted(
        count_rows(missing_value_recovery(spark, data_dir), *FILLED_COLUMNS)
    ) == [
        (0, 50, 1, 49),
        (1, 49, 2, 47),
        (2, 47, 2, 22),
        (3, 22, 2, 20),
        (4, 20, None, None),
        (5, None, None, 7),
    ]


def test_deduplicates_and_isolates_rows_without_card_or_date(spark, tmp_path):
    timestamp = jan(2, 9)
    ledger = sales(
        "card at nr till old amount new ref",
        *(
            ("A", timestamp, 1, "T3", 9, None, 7, "paid"),
            ("A", timestamp, 1, "T3", 9, None, 7, ""),
        ),
        ("A", None, 2, "T9", None, 1, None, ""),
        *(
            ("", timestamp, 3, "T1", 5, 1, 4, None),
            (None, timestamp, 4, "", None, 1, -1, None),
        ),
        ("B", timestamp, 5, "T1", 0, 1, None, None),
    )
    data_dir = write_tables(tmp_path, ledger=ledger, **may_2018.MASTER_DATA)
    assert set(count_rows(missing_value_recovery(spark, data_dir)).elements()) == {
        ("A", timestamp, 1, "T3", 9, None, 7, 9, 2, 7, 2, True),
        ("A", None, 2, "T9", None, 1, None, None, 1, None, None, False),
        (None, timestamp, 4, None, None, 1, -1, None, 1, None, None, False),
        ("B", timestamp, 5, "T1", 0, 1, None, 0, 1, -1, 1, False),
    }


def test_random_histories_match_reference_across_slices(spark, as_if_huge, tmp_path):
    rng, ledger, expected = Random(0), [], Counter()
    for card_id, size in enumerate([1_500, *range(1, 40)]):
        transactions = []
        while len(transactions) < size:
            transactions.append(
                tuple(rng.choice([None, rng.randint(-2, 9)]) for _ in range(3))
            )
            gap_length = rng.choice([0, 0, 1, 2, 3, size // 6])
            for _ in range(gap_length):
                transactions.append((None, rng.randint(-3, 3), rng.choice([None, -1])))
        transactions = transactions[card_id % 2 :]
        expected += reference_recovery(transactions, len(ledger))
        ledger += history(str(card_id), transactions, len(ledger))
    data_dir = write_tables(tmp_path, ledger=ledger)
    recovered_df = missing_value_recovery(spark, data_dir)
    assert count_rows(recovered_df, *FILLED_COLUMNS) == expected
    assert_matches_sql(recovered_df, data_dir, MISSING_VALUE_RECOVERY)
