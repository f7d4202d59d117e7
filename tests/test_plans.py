"""Tests that query plans push down filters, prune columns and avoid unnecessary shuffles."""

import re
from datetime import date

import pytest

from tests.support import SUPPLIED_TABLES, count_spark_jobs, session_settings
from tillbook import Books
from tillbook.operators import fraud, ingest
from tillbook.operators.joins import null_safe_anti_join
from tillbook.plans.fraud import LEDGER_HISTORY
from tillbook.queries import documents, estimates, inquiries, loading, settlement
from tillbook.schemas import FEED, LEDGER, LOAD_QUARANTINE


@pytest.fixture
def data_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: (.*)", plan))


def shuffled_columns(plan):
    """Return the input column names of each shuffle in the plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_settlement_totals_prune_scan_and_aggregate_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(settlement.settlement_totals(spark, data_dir))
    assert "IsNull(lodge_ref)" in pushed_filters(plan)
    assert (
        "struct<terminal_id:string,transaction_amount:decimal(18,2),lodge_ref:string>"
        in plan
    )
    assert shuffled_columns(plan)
    assert not any(
        "transaction_amount" in columns for columns in shuffled_columns(plan)
    )


def test_card_and_date_filters_are_pushed_down(spark, data_dir, plan_of):
    transactions_df = inquiries.card_transactions(spark, data_dir, "007")
    assert "EqualTo(card_id,007)" in pushed_filters(plan_of(transactions_df))
    payouts_df = documents.payout_details(spark, data_dir, date(2024, 1, 2))
    assert "EqualTo(settle_date,2024-01-02)" in pushed_filters(plan_of(payouts_df))
    day_total_df = inquiries.merchant_day_total(spark, data_dir, 1, "2-Jan-2024")
    assert "LessThan(transaction_date,2024-01-03T00:00)" in pushed_filters(
        plan_of(day_total_df)
    )


def test_feed_is_not_shuffled_when_ledger_exceeds_broadcast_threshold(
    spark, data_dir, plan_of
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = plan_of(loading.new_transactions(spark, data_dir))
    assert "missed-numbers" in plan
    assert shuffled_columns(plan) == []


def test_fraud_checks_share_one_shuffle_without_python_udfs(
    spark, as_if_huge, data_dir, plan_of
):
    plan = plan_of(fraud.find_anomalies(Books.open(spark, data_dir).read(LEDGER)))
    assert len(shuffled_columns(plan)) == 1
    assert "_slice" in shuffled_columns(plan)[0]
    assert "Python" not in plan


def test_card_history_row_numbers_share_one_ledger_shuffle(
    spark, as_if_huge, data_dir, plan_of
):
    plan = plan_of(inquiries.card_history(spark, data_dir))
    assert sum("card_old_value" in columns for columns in shuffled_columns(plan)) == 1


def test_anti_join_with_missing_table_does_not_shuffle(
    spark, as_if_huge, data_dir, plan_of
):
    feed_df, empty_df = Books.open(spark, data_dir).read_all(FEED, LOAD_QUARANTINE)
    assert (
        shuffled_columns(
            plan_of(null_safe_anti_join(feed_df.select("terminal_id"), empty_df))
        )
        == []
    )


def test_load_pushes_feed_key_range_down_to_large_ledger(
    spark, data_dir, plan_of, monkeypatch
):
    feed_df, ledger_df = Books.open(spark, data_dir).read_all(FEED, LEDGER)
    captured_dfs = []
    original_head = type(feed_df).head
    monkeypatch.setattr(
        type(feed_df),
        "head",
        lambda df, *n: captured_dfs.append(df) or original_head(df, *n),
    )
    monkeypatch.setattr(
        ingest, "materialise", lambda df, _: captured_dfs.append(df) or df
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        ingest.new_transactions(feed_df, ledger_df)
    nodes = (node for df in captured_dfs for node in plan_of(df).split("\n\n"))
    scans = [node for node in nodes if "ledger.parquet" in node]
    assert scans and all("GreaterThanOrEqual(transaction_nr" in scan for scan in scans)


def test_neighbour_lookup_scans_history_once_with_partition_pruning(
    spark, data_dir, plan_of
):
    books = Books.open(spark, data_dir).fork()
    feed_df, ledger_df = books.read_all(FEED, LEDGER)
    with books.change() as change:
        LEDGER_HISTORY.restart(change, ledger_df.filter("transaction_nr % 2 = 0"))
        LEDGER_HISTORY.extend(change, ledger_df.filter("transaction_nr % 2 = 1"))
        plan = plan_of(LEDGER_HISTORY.extend(change, feed_df))
    assert len(re.findall(r"PartitionFilters: .*trade_day#\d+ IN", plan)) == 1
    assert "ledger.parquet" not in plan


def test_daily_settlement_runs_at_most_twenty_spark_jobs(spark, data_dir):
    Books.open(spark, data_dir).read_all(*SUPPLIED_TABLES)
    assert (
        count_spark_jobs(spark, lambda: settlement.daily_settlement(spark, data_dir))
        <= 20
    )


def test_unusual_transaction_scores_shuffle_ledger_twice(
    spark, as_if_huge, data_dir, plan_of
):
    plan = plan_of(estimates.unusual_transaction_scores(spark, data_dir))
    assert sum("transaction_nr" in columns for columns in shuffled_columns(plan)) == 2
