"""Tests for the card block list, using hand-computed expected results."""

from datetime import date, datetime

import pyarrow.parquet as pq

from tests.support import create_arrow_table, values, write_tables
from tests.test_reports_by_hand import jan, sales
from tillbook import Books
from tillbook.plans.fraud import BLOCK_LIST, publish_block_list
from tillbook.queries.fraud import card_block_list
from tillbook.schemas import CARD_REVIEWS


def make_balance_gain_rows(card_id, *events, new=10):
    """Build one zero-amount sale per (terminal, time) event, taking the balance from 9 to `new`."""
    return sales(
        "card old amount new till sent",
        *((card_id, 9, 0, new, *event) for event in events),
    )


TWO_TERMINALS = [
    ("T1", jan(2, 8)),
    ("T1", jan(3, 8)),
    ("T9", jan(4, 8)),
    ("T3", jan(5, 8)),
]


def test_lists_card_at_earlier_of_second_terminal_or_confirmed_review(spark, tmp_path):
    tables = {
        "ledger": [
            *make_balance_gain_rows("suspected", *TWO_TERMINALS),
            *make_balance_gain_rows("cleared", *TWO_TERMINALS),
            *make_balance_gain_rows("confirmed later", *TWO_TERMINALS),
            *make_balance_gain_rows("confirmed first", *TWO_TERMINALS),
            *make_balance_gain_rows(
                "one terminal", *TWO_TERMINALS[:2], ("", jan(4, 8)), ("T2", None)
            ),
            *make_balance_gain_rows("lost value", *TWO_TERMINALS, new=8),
            *make_balance_gain_rows("", *TWO_TERMINALS),
            *make_balance_gain_rows("half loaded", TWO_TERMINALS[0]),
            *sales(
                "card old amount new till sent",
                *(("x", 0, 5, -1, *event) for event in TWO_TERMINALS),
            ),
        ],
        "feed": make_balance_gain_rows("half loaded", ("T2", jan(2, 8))),
        "card_reviews": [
            ("cleared", jan(9), 0),
            ("confirmed later", jan(9), 1),
            ("confirmed first", jan(4), 1),
            ("never used", jan(9), 1),
        ],
    }
    assert sorted(
        card_block_list(spark, write_tables(tmp_path, **tables)).collect()
    ) == [
        ("confirmed first", "confirmed", jan(4, 0), 0, 0),
        ("confirmed later", "confirmed", jan(4, 8), 0, 0),
        ("half loaded", "suspected", jan(2, 8), 0, 0),
        ("never used", "confirmed", jan(9, 0), 0, 0),
        ("suspected", "suspected", jan(4, 8), 0, 0),
    ]


def test_deduplicates_sales_after_listing_keeping_lowest_amount(
    spark, as_if_huge, tmp_path
):
    later = jan(9, 0, 0, 1)
    ledger = sales(
        "card nr till at amount",
        *(
            ("A", 1, "T1", jan(9, 0), 100),
            ("A", 2, "T1", None, 100),
            ("B", 3, "T1", later, 100),
        ),
        *(
            ("A", 4, "T1", later, 9),
            ("A", 4, "T2", later, 20),
            ("A", 5, "T1", later, -100),
        ),
        *[("A", None, None, later, "0.50")] * 200,
    )
    feed = sales(
        "card nr till at amount", ("A", 4, "T1", later, 3), ("A", 4, "T1", later, 0)
    )
    data_dir = write_tables(
        tmp_path, ledger=ledger, feed=feed, card_reviews=[("A", jan(9), 1)]
    )
    assert card_block_list(spark, data_dir).collect() == [
        ("A", "confirmed", jan(9, 0), 3, 23.5)
    ]


def test_removes_cleared_card_on_next_run(spark, tmp_path):
    ledger = [
        *make_balance_gain_rows("A", *TWO_TERMINALS),
        *make_balance_gain_rows("B", *TWO_TERMINALS),
    ]
    books = Books.open(spark, write_tables(tmp_path, ledger=ledger)).fork()
    assert values(publish_block_list(books), "card_id") == ["A", "B"]
    reviews = create_arrow_table(CARD_REVIEWS, [("A", date(2024, 2, 1), 0)])
    pq.write_table(reviews, tmp_path / "card_reviews.parquet")
    publish_block_list(books)
    block_list_df = Books.open(spark, books.root).read(BLOCK_LIST)
    assert block_list_df.collect() == [
        ("B", "suspected", datetime(2024, 1, 4, 8), 0, 0)
    ]
