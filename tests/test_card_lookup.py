"""Tests for data skipping when looking up a card in ledger files written by the jobs."""

from datetime import datetime

import pytest

from tests.support import count_rows, collect_scan_metrics
from tillbook import Books
from tillbook.plans.housekeeping import compact_table
from tillbook.plans.loading import load_feed
from tillbook.plans.settlement import settle_transactions
from tillbook.queries.inquiries import card_transactions
from tillbook.schemas import FEED, LEDGER


@pytest.fixture
def books(spark, test_data):
    return Books.open(spark, str(test_data / "sf0.1")).fork()


@pytest.fixture
def ordinary_card(books):
    counts_df = books.read(FEED).groupBy("card_id").count()
    return counts_df.filter("count = 20").orderBy("card_id").offset(50).head().card_id


def measure_scan_fraction(books, card_id):
    ledger = books.read(LEDGER)
    result_df = card_transactions(books.spark, books.root, card_id)
    # reverse() prevents predicate pushdown, so the expected rows come from a full scan.
    assert (
        count_rows(result_df)
        == count_rows(ledger.filter(f"reverse(card_id) = '{card_id[::-1]}'"))
        != {}
    )
    return collect_scan_metrics(result_df)["numOutputRows"] / ledger.count()


def test_lookup_skips_most_rows_after_load_and_settlement(books, ordinary_card):
    with books.change() as change:
        change.clear(LEDGER)
    load_feed(books)
    assert measure_scan_fraction(books, ordinary_card) < 0.05
    settle_transactions(books, datetime(2024, 2, 5, 18))
    assert measure_scan_fraction(books, ordinary_card) < 0.05


def test_compaction_enables_data_skipping_on_supplied_ledger(books, ordinary_card):
    assert measure_scan_fraction(books, ordinary_card) > 0.5
    compact_table(books, LEDGER)
    assert measure_scan_fraction(books, ordinary_card) < 0.1
