"""Tests for restoring the order of known card histories with corrupted timestamps."""

from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

from tests.support import count_rows, create_df, nulls_last, write_tables
from tillbook import Books
from tillbook.operators.fraud import CARD_ORDER
from tillbook.operators.order_repair import card_order_repair
from tillbook.queries import fraud as queries
from tillbook.schemas import LEDGER

START = datetime(2024, 1, 1)
DOWNLOADED = datetime(2024, 2, 1)
INVALID_TIMESTAMPS = [None, datetime(2001, 1, 1), datetime(2025, 1, 1)]


def history(card_id, transactions):
    """Build ledger rows from correctly ordered (hour or invalid timestamp, opening, closing) tuples."""
    return [
        (
            transaction_nr,
            DOWNLOADED,
            None,
            card_id,
            START + timedelta(hours=time) if isinstance(time, int) else time,
            opening,
            opening - closing,
            closing,
        )
        for transaction_nr, (time, opening, closing) in enumerate(transactions)
    ]


def group_by_card(df):
    rows_by_card = defaultdict(list)
    for row in df.orderBy("position").collect():
        rows_by_card[row.card_id].append(row)
    return rows_by_card


def test_restores_order_across_long_runs_of_invalid_timestamps(spark, as_if_huge):
    rng, rows = Random(0), []
    for card_id in range(30):
        corruption_rate = rng.choice([0.1, 0.5, 1])
        times = [
            rng.choice(INVALID_TIMESTAMPS) if rng.random() < corruption_rate else hour
            for hour in range(40)
        ]
        balances = sorted(rng.sample(range(500), 41), reverse=True)
        # Randomise transaction numbers so the order can only be inferred from the balances.
        transactions = history(str(card_id), zip(times, balances, balances[1:]))
        rows += [(rng.randrange(10**6), *row[1:]) for row in transactions]

    repaired = group_by_card(
        card_order_repair(create_df(spark, LEDGER, rows + rows[:50]))
    )
    assert len(repaired) > 25
    for card_rows in repaired.values():
        opening_balances = [row.card_old_value for row in card_rows]
        assert opening_balances == sorted(opening_balances, reverse=True)
        assert [row.position for row in card_rows] == list(range(1, 41))
        assert not any(row.break_after for row in card_rows)
    assert (
        sum(row.break_before for card_rows in repaired.values() for row in card_rows)
        > 300
    )


def test_preserves_real_balance_breaks_and_orders_edge_case_rows(spark):
    histories = {
        "sound": [(0, 9, 8), (1, 8, 7)],
        "topped up": [(0, 9, 8), (None, 30, 25), (2, 25, 20)],
        "free rides": [(0, 9, 8), (None, 8, 8), (None, 8, 8), (3, 8, 5)],
        "fits nowhere": [(0, 9, 8), (1, 8, 7), (None, 50, 40)],
        "refunded": [(0, 9, 8), (1, 8, 7), (None, 50, 40), (None, 40, 50)],
    }
    rows = [
        row
        for card, transactions in histories.items()
        for row in history(card, transactions)
    ]
    repaired = group_by_card(card_order_repair(create_df(spark, LEDGER, rows)))

    assert {
        card: [row.transaction_nr for row in rows] for card, rows in repaired.items()
    } == {
        card: list(range(len(transactions)))
        for card, transactions in histories.items()
        if card != "sound"
    }
    assert {
        card: sum(row.break_after for row in rows) for card, rows in repaired.items()
    } == {
        "topped up": 1,
        "free rides": 0,
        "fits nowhere": 1,
        "refunded": 1,
    }
    assert repaired["topped up"][1].estimated_date == START + timedelta(hours=2)
    assert repaired["fits nowhere"][2].estimated_date is None


def test_preserves_distinct_rows_and_trusted_order_in_messy_histories(spark, messy_dir):
    result_df = queries.card_order_repair(spark, messy_dir)
    repaired = group_by_card(result_df)
    transactions = count_rows(
        Books.open(spark, messy_dir).read(LEDGER), "card_id", *CARD_ORDER
    )
    assert count_rows(result_df, "card_id", *CARD_ORDER) == {
        r: 1 for r in transactions if r[0] in repaired
    }
    for rows in repaired.values():
        trusted_keys = [
            [row[name] for name in CARD_ORDER] for row in rows if row.clock == "trusted"
        ]
        assert trusted_keys == sorted(trusted_keys, key=nulls_last)


def test_returns_no_rows_for_empty_ledger(spark, tmp_path):
    assert queries.card_order_repair(spark, write_tables(tmp_path)).isEmpty()
