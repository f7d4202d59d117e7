"""Tests that streaming output is unaffected by micro-batch boundaries or crashes around commits."""

import os
from datetime import date, datetime
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import may_2018
from tests.messy_tables import generate_messy_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    count_rows,
    stop,
    values,
    write_tables,
)
from tillbook import Books
from tillbook.errors import BooksError
from tillbook.operators.settle import issued_after, with_stamped_totals
from tillbook.plans.counters import last_issued
from tillbook.plans.settlement import settle_transactions
from tillbook.queries import streams_sql
from tillbook.schemas import FEED, LEDGER, LOAD_QUARANTINE, SETTLEMENTS
from tillbook.session import build_stateful_session
from tillbook.sources.books import STREAMED_LEDGER
from tillbook.sources.files import HadoopFileSystem
from tillbook.streaming import alerts, balances, faults, takings
from tillbook.streaming.feed import read_feed_stream
from tillbook.streaming.ingest import stream_ingest
from tillbook.streaming.settlement import close_open_day, stream_settlement


class StreamTestEnv:
    """Test harness that writes feed files incrementally and streams them into forked books."""

    def __init__(self, spark, base_dir, **tables):
        self.spark = spark
        self.data_dir = write_tables(base_dir / "data", **tables)
        self.feed = Path(self.data_dir, "feed.parquet")
        self.feed.unlink()
        self.feed.mkdir()
        self.root = base_dir / "books"
        Books.open(spark, self.data_dir).fork(str(self.root))

    @property
    def books(self):
        return Books.open(self.spark, str(self.root))

    def deliver(self, rows):
        file_index = len(list(self.feed.iterdir()))
        pq.write_table(
            create_arrow_table(FEED, rows), self.feed / f"{file_index}.parquet"
        )
        os.utime(
            self.feed / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index)
        )

    def catch_up(self, start_stream, files_per_batch=1):
        books = self.books
        start_stream(books, read_feed_stream(books, files_per_batch)).awaitTermination()

    def follow_with_stops(self, start_stream, rows, monkeypatch):
        """Run three micro-batches, simulating one crash just after a commit and one just before."""
        first_batch, *remaining_batches = batched(rows, len(rows) // 3 + 1)
        self.deliver(first_batch)
        self.catch_up(start_stream)
        # Delete the commit log entry so Spark treats the batch as incomplete and replays it.
        for commit_file in self.root.glob("checkpoints/*/commits/*0*"):
            commit_file.unlink()

        for batch in remaining_batches:
            self.deliver(batch)
        expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(HadoopFileSystem, "move_if_absent", stop)
            self.catch_up(start_stream)
        self.catch_up(start_stream)


@pytest.mark.parametrize(
    ("stream", "table", "sql"),
    [
        (stream_ingest, STREAMED_LEDGER, streams_sql.STREAM_INGEST),
        (
            takings.stream_merchant_day_totals,
            takings.MERCHANT_DAY_TOTALS,
            streams_sql.STREAM_MERCHANT_DAY_TOTALS,
        ),
        (
            alerts.stream_balance_breaks,
            alerts.BALANCE_ALERTS,
            streams_sql.STREAM_BALANCE_BREAKS,
        ),
        (
            alerts.stream_arithmetic_alerts,
            alerts.ARITHMETIC_ALERTS,
            streams_sql.STREAM_ARITHMETIC_ALERTS,
        ),
        (
            balances.stream_card_balances,
            balances.CARD_BALANCES,
            streams_sql.STREAM_CARD_BALANCES,
        ),
        (
            faults.stream_terminal_errors,
            faults.FAULT_EPISODES,
            streams_sql.STREAM_TERMINAL_ERRORS,
        ),
    ],
    ids=[
        "ingest",
        "day totals",
        "balance breaks",
        "arithmetic",
        "card balances",
        "episodes",
    ],
)
def test_output_is_independent_of_order_batching_and_restarts(
    spark, tmp_path, monkeypatch, stream, table, sql
):
    tables = generate_messy_tables(seed=3)
    env = StreamTestEnv(spark, tmp_path, **tables)
    env.follow_with_stops(stream, tables["feed"], monkeypatch)
    assert_matches_sql(env.books.read(table), env.data_dir, sql)


def test_settlement_carries_balances_across_batches_and_restarts(
    spark, tmp_path, monkeypatch
):
    tables = generate_messy_tables(seed=4)
    feed = create_arrow_table(FEED, tables["feed"]).sort_by("download_date")
    env = StreamTestEnv(spark, tmp_path, **tables)
    counter_before = last_issued(env.books, SETTLEMENTS)
    env.follow_with_stops(stream_settlement, feed.to_pylist(), monkeypatch)
    for _ in range(2):
        close_open_day(env.books)

    payouts_df = issued_after(env.books.read(SETTLEMENTS), counter_before).drop(
        "merchant_name"
    )
    assert_matches_sql(payouts_df, env.data_dir, streams_sql.STREAM_DAILY_SETTLEMENT)
    reconciliation_df = with_stamped_totals(payouts_df, env.books.read(LEDGER))
    assert reconciliation_df.filter("stamped_total != total_amount").isEmpty()


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_payouts_are_independent_of_batch_size(spark, tmp_path, files_per_batch):
    tables = generate_messy_tables(seed=4)
    env = StreamTestEnv(spark, tmp_path, **tables)
    counter_before = last_issued(env.books, SETTLEMENTS)
    for start in range(3):
        env.deliver(tables["feed"][start::3])
    # Give the first two files the same modification time.
    os.utime(env.feed / "1.parquet", (1e9, 1e9))
    env.catch_up(stream_settlement, files_per_batch)
    count_before_close = env.books.read(SETTLEMENTS).count()
    close_open_day(env.books)

    payouts_df = issued_after(env.books.read(SETTLEMENTS), counter_before).drop(
        "merchant_name"
    )
    assert_matches_sql(payouts_df, env.data_dir, streams_sql.STREAM_DAILY_SETTLEMENT)
    assert count_before_close > len(tables["settlements"])


def test_cross_batch_tie_is_resolved_before_day_closes(spark, tmp_path):
    env = StreamTestEnv(spark, tmp_path, **may_2018.MASTER_DATA)
    for amount in (30, 10, 20):
        env.deliver([(1, "2018-05-10", "T1", None, None, None, amount)])
    env.catch_up(stream_settlement)
    close_open_day(env.books)
    assert values(env.books.read(SETTLEMENTS), "total_amount") == [10]


def test_late_download_for_closed_day_is_paid_in_next_settlement(spark, tmp_path):
    env = StreamTestEnv(spark, tmp_path, **may_2018.MASTER_DATA)
    for transaction_nr, day in enumerate(["2018-05-10", "2018-05-10", "2018-05-12"]):
        env.deliver([(transaction_nr, day, "T1", None, None, None, 10)])
        env.catch_up(stream_settlement)
        close_open_day(env.books)
    payouts = count_rows(env.books.read(SETTLEMENTS), "settle_date", "total_amount")
    assert payouts == {(date(2018, 5, 10), 10): 1, (date(2018, 5, 12), 20): 1}


def test_streamed_row_is_immutable_once_settled(spark, tmp_path):
    env = StreamTestEnv(spark, tmp_path, **may_2018.MASTER_DATA)
    env.deliver([(1, "2018-05-10", "T1", None, None, None, 10), (None, "2018-05-10")])
    env.catch_up(stream_ingest)
    settle_transactions(env.books, datetime(2018, 5, 10, 18))
    env.deliver([(1, "2018-05-09", "T1", None, None, None, 99)])
    env.catch_up(stream_ingest)
    ledger_rows = count_rows(env.books.read(LEDGER), "transaction_amount", "lodge_ref")
    assert ledger_rows == {(10, "051020180000001"): 1}
    assert values(env.books.read(LOAD_QUARANTINE), "reason") == ["no_number"]


def test_late_row_that_fills_balance_gap_retracts_alert(spark, tmp_path):
    first_row, late_row, last_row = (
        (hour, None, None, "A", datetime(2018, 5, 10, hour), 9 - hour, 1, 8 - hour)
        for hour in range(3)
    )
    env = StreamTestEnv(spark, tmp_path)
    for batch, expected_alerts in (([first_row, last_row], [2]), ([late_row], [])):
        env.deliver(batch)
        env.catch_up(alerts.stream_balance_breaks)
        assert (
            values(env.books.read(alerts.BALANCE_ALERTS), "transaction_nr")
            == expected_alerts
        )


def test_batch_without_late_rows_skips_history_lookup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillbook.plans.history.lookup", stop)
    env = StreamTestEnv(spark, tmp_path)
    for hour, balance in enumerate([9, 8, 5]):
        env.deliver(
            [
                (
                    hour,
                    None,
                    None,
                    "A",
                    datetime(2018, 5, 10, hour),
                    balance,
                    1,
                    balance - 1,
                )
            ]
        )
    env.catch_up(alerts.stream_balance_breaks)
    active_alerts_df = env.books.read(alerts.BALANCE_ALERTS)
    assert count_rows(active_alerts_df, "transaction_nr", "previous_value") == {
        (2, 7): 1
    }


def test_stateful_session_does_not_modify_shared_session_conf(spark):
    conf_before = spark.conf.getAll
    session = build_stateful_session(spark, state_partitions=3)
    assert spark.conf.getAll == conf_before
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_late_error_merges_two_fault_episodes(spark, tmp_path):
    env = StreamTestEnv(spark, tmp_path)
    for times, expected_counts in (
        (["09:00", "10:00", "10:30:01"], [1, 1, 1]),
        (["09:30"], [1, 3]),
    ):
        env.deliver(
            [
                (1, None, "T1", None, f"2018-05-10 {time}", 0, 1, 0, "E")
                for time in times
            ]
        )
        env.catch_up(faults.stream_terminal_errors)
        assert (
            values(env.books.read(faults.FAULT_EPISODES), "error_rows")
            == expected_counts
        )


def test_resuming_stream_without_checkpoint_raises(spark, tmp_path):
    env = StreamTestEnv(spark, tmp_path)
    env.deliver(may_2018.TRANSACTIONS)
    env.catch_up(alerts.stream_arithmetic_alerts)
    forked_books = env.books.fork()
    with pytest.raises(BooksError, match="checkpoint"):
        alerts.stream_arithmetic_alerts(forked_books, read_feed_stream(forked_books))
