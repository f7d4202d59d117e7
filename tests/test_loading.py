"""Tests for feed ingestion under both rule sets and for data quality validation."""

import pytest

from tests.support import (
    count_rows,
    create_df,
    count_shuffled_rows,
    values,
    write_tables,
)
from tillbook import CORRECTED, Books
from tillbook.operators.ingest import deduplicate_by_number, new_transactions
from tillbook.plans.loading import CLEAN_FEED, FEED_QUARANTINE, load_feed, validate_feed
from tillbook.schemas import FEED, LEDGER, LOAD_QUARANTINE


@pytest.fixture
def books(spark, tmp_path):
    feed = [
        (1, "2024-01-02", "amended"),
        (2, "2024-01-03", "later"),
        (2, "2024-01-02", "first"),
        (2, "2024-01-02", "first"),
        (2, None, "undated"),
        (None, "2024-01-02", "no number"),
    ]
    data_dir = write_tables(tmp_path, feed=feed, ledger=[(1, "2024-01-01", "stored")])
    return Books.open(spark, data_dir).fork()


def test_classic_load_keeps_duplicates_and_reloads_unnumbered_rows(books):
    assert values(load_feed(books), "transaction_nr") == [2, 2, 2, 2, None]
    assert values(load_feed(books), "transaction_nr") == [None]
    assert values(books.read(LEDGER).filter("transaction_nr = 1"), "terminal_id") == [
        "stored"
    ]


def test_corrected_load_deduplicates_and_is_idempotent(books):
    for _ in range(2):
        load_feed(books, CORRECTED)
        assert values(books.read(LEDGER), "terminal_id") == ["first", "stored"]
        assert count_rows(books.read(LOAD_QUARANTINE), "terminal_id", "reason") == {
            ("first", "repeat"): 1,
            ("later", "repeat"): 1,
            ("undated", "repeat"): 1,
            ("no number", "no_number"): 1,
        }


@pytest.mark.parametrize("is_huge", [False, True])
def test_new_transactions_handles_bitmap_word_boundaries_and_int64_limits(
    spark, request, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    numbers = [
        -(2**63),
        -(2**63) + 1,
        -65,
        -64,
        -1,
        0,
        31,
        32,
        63,
        64,
        2**63 - 2,
        2**63 - 1,
    ]
    feed_df = create_df(spark, FEED, [(number,) for number in numbers])
    for existing, missing in (
        (numbers[::2], numbers[1::2]),
        (numbers[1::2], numbers[::2]),
    ):
        ledger_df = create_df(
            spark, LEDGER, [(number,) for number in [*existing, None]]
        )
        assert values(new_transactions(feed_df, ledger_df), "transaction_nr") == missing


@pytest.mark.parametrize("is_huge", [False, True])
def test_deduplicate_keeps_first_row_ordered_with_nulls_last(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    expected = [
        (1,),
        (2, "2024-01-02", "b"),
        (3, "2024-01-02", "a"),
        (4,),
        (None, None, "a"),
    ]
    duplicates = [
        (2, "2024-01-03", "a"),
        (2, None, "a"),
        (3, "2024-01-02"),
        (4,),
        (None,),
    ]
    deduped_df = deduplicate_by_number(
        create_df(spark, FEED, [*duplicates * 50, *expected]), ["download_date"]
    )
    assert count_rows(deduped_df) == count_rows(create_df(spark, FEED, expected))


def test_deduplicate_shuffles_only_rows_with_duplicate_keys(spark):
    df = spark.range(0, 1_010, 1, 4).selectExpr(
        "id % 1000 AS transaction_nr", "id AS arrival"
    )
    deduped_df = deduplicate_by_number(df, ["arrival"])
    assert values(deduped_df, "arrival") == list(range(1_000))
    assert count_shuffled_rows(deduped_df) == 20


def test_validate_feed_routes_each_row_to_one_table_and_is_idempotent(spark, messy_dir):
    books = Books.open(spark, messy_dir).fork()
    validate_feed(books)
    violation_counts = dict(validate_feed(books).collect())
    clean_df, quarantine_df = books.read_all(CLEAN_FEED, FEED_QUARANTINE)
    assert count_rows(clean_df) + count_rows(
        quarantine_df, *FEED.columns
    ) == count_rows(books.read(FEED))
    assert quarantine_df.count() == violation_counts["any"]
    assert not clean_df.isEmpty()
    assert not quarantine_df.filter("size(broken_rules) > 2").isEmpty()
