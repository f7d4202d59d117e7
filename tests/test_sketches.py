"""Tests that approximate aggregates match the exact results within their error bounds."""

from collections import defaultdict
from datetime import date

import pytest

from tests.support import count_rows, run_sql, write_tables
from tillbook import Books
from tillbook.operators import sketches
from tillbook.plans.housekeeping import update_card_sketches
from tillbook.queries import estimates
from tillbook.queries.common_sql import with_tables


@pytest.fixture(params=["ordinary", "messy", "empty"])
def data_dir(request, test_data, messy_dir, tmp_path):
    dataset_dirs = {"ordinary": str(test_data / "sf0.01"), "messy": messy_dir}
    return dataset_dirs.get(request.param) or write_tables(tmp_path)


def exact(data_dir, query):
    return count_rows(run_sql(data_dir, with_tables(query)))


def test_merchant_card_counts_are_exact_within_sketch_capacity(spark, data_dir):
    sql = """
        SELECT merchant_id, date_trunc('month', transaction_date)::DATE AS m,
               count(DISTINCT card_id)
        FROM stored JOIN owners USING (terminal_id)
        WHERE card_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY merchant_id, ROLLUP (m)"""
    assert count_rows(estimates.approx_merchant_cards(spark, data_dir)) == exact(
        data_dir, sql
    )


def test_active_card_counts_are_exact_within_sketch_capacity(spark, data_dir):
    sql = """
        , uses AS (SELECT card_id, transaction_date::DATE AS used FROM stored WHERE card_id NOTNULL)
        SELECT day, count(DISTINCT card_id) FILTER (used = day),
               count(DISTINCT card_id) FILTER (used >= day - 6), count(DISTINCT card_id)
        FROM (SELECT DISTINCT used AS day FROM uses) JOIN uses ON used <= day GROUP BY day"""
    assert count_rows(estimates.approx_active_cards(spark, data_dir)) == exact(
        data_dir, sql
    )


def test_saturated_sketches_have_bounded_size_and_error_and_ignore_duplicates(
    spark, tmp_path
):
    ledger_df = spark.range(600_000).selectExpr(
        "CAST(id % 400000 AS STRING) AS card_id",
        "CAST(DATE '2024-01-01' + CAST(id DIV 200000 AS INT) AS TIMESTAMP_NTZ) AS transaction_date",
    )
    books = Books.open(spark, write_tables(tmp_path)).fork()
    update_card_sketches(books, ledger_df.filter("card_id < '3'"))
    incremental_df = update_card_sketches(
        books, ledger_df.filter("card_id >= '2'").repartition(3)
    )

    assert incremental_df.filter("length(sketch) > 129 * 1024").isEmpty()
    batch_df = sketches.merge_daily_sketches(sketches.daily_card_sketches(ledger_df))
    assert count_rows(sketches.active_cards(incremental_df)) == count_rows(
        sketches.active_cards(batch_df)
    )
    for start_date, expected_count in (
        (date(2024, 1, 1), 400_000),
        (date(2024, 1, 3), 200_000),
    ):
        estimate = (
            sketches.cards_between(incremental_df, start_date, date(2024, 1, 3))
            .head()
            .cards
        )
        assert estimate == pytest.approx(expected_count, rel=0.03)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    purchases_sql = """
        SELECT merchant_id, transaction_amount FROM stored JOIN owners USING (terminal_id)
        WHERE transaction_amount > 0"""
    amounts = defaultdict(list)
    for merchant_id, amount in sorted(exact(data_dir, purchases_sql).elements()):
        amounts[merchant_id].append(amount)

    result = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.merchant_id: row.purchases for row in result} == {
        merchant_id: len(sorted_amounts)
        for merchant_id, sorted_amounts in amounts.items()
    }
    for row in result:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                n
                for n, value in enumerate(amounts[row.merchant_id], 1)
                if value == estimate
            ]
            assert (
                min(abs(n - quantile * row.purchases) for n in ranks)
                <= 0.005 * row.purchases + 1
            )


def test_finds_all_heavy_hitter_cards_and_terminals_with_exact_counts(spark, data_dir):
    sql = """
        SELECT kind, member_id, count(*) AS n
        FROM (SELECT 'card' AS kind, card_id AS member_id FROM incoming
              UNION ALL SELECT 'terminal', terminal_id FROM incoming)
        WHERE member_id IS NOT NULL GROUP BY 1, 2
        QUALIFY n * 200 >= sum(n) OVER (PARTITION BY kind)"""
    result_df = estimates.approx_busiest_cards_and_terminals(spark, data_dir)
    assert count_rows(result_df) == exact(data_dir, sql)
