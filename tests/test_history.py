"""Tests that incremental checks prune date partitions and still match a full recompute."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import batched
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

from tests import may_2018
from tests.support import (
    assert_matches_sql,
    count_rows,
    create_df,
    collect_scan_metrics,
    session_settings,
    values,
)
from tests.test_streams import StreamTestEnv
from tillbook import CLASSIC, CORRECTED
from tillbook.operators.fraud import find_anomalies
from tillbook.plans import fraud
from tillbook.plans.close import end_of_day_close
from tillbook.plans.history import CardHistory
from tillbook.plans.housekeeping import compact_table
from tillbook.plans.replay import replay_settlement
from tillbook.queries.streams_sql import STREAM_BALANCE_BREAKS
from tillbook.schemas import ABNORMAL_ACCOUNTS, LEDGER
from tillbook.streaming import alerts

NOON = datetime(2024, 1, 1, 12)


def make_sale(card_id, day, timestamp=None):
    """Build a sale for a card that spends one dollar a day, so a missing day causes a balance break."""
    return (
        day,
        None,
        "T1",
        card_id,
        timestamp or NOON + timedelta(days=day),
        900 - day,
        1,
        899 - day,
    )


def make_unnumbered_sale(card_id, day):
    return (None, *make_sale(card_id, day)[1:])


class BatchHarness:
    """Runs the batch job in tests shared with the streaming job."""

    history = fraud.LEDGER_HISTORY

    def __init__(self, env):
        self.site = env

    def take(self, rows):
        self.site.deliver(rows)
        fraud.load_and_update_findings(self.site.books)

    def flagged(self):
        books = self.site.books
        findings_df = fraud.read_findings(books)
        assert count_rows(findings_df) == count_rows(
            find_anomalies(books.read(LEDGER)).drop("difference")
        )
        return values(findings_df, "transaction_nr")


class StreamHarness(BatchHarness):
    history = alerts.MOVEMENTS

    def take(self, rows):
        self.site.deliver(rows)
        self.site.catch_up(alerts.stream_balance_breaks)

    def flagged(self):
        alerts_df = self.site.books.read(alerts.BALANCE_ALERTS)
        assert_matches_sql(alerts_df, self.site.data_dir, STREAM_BALANCE_BREAKS)
        return values(alerts_df, "transaction_nr")


@pytest.fixture
def reads(monkeypatch):
    """Record the history table's scan metrics for each CardHistory.extend call."""
    scan_metrics = []
    original_extend = CardHistory.extend

    def extend_with_metrics(history, change, arrivals):
        neighbours_df = original_extend(history, change, arrivals)
        scan_metrics.append(
            collect_scan_metrics(neighbours_df, f"/data/{history.rows.name}/")
        )
        return neighbours_df

    monkeypatch.setattr(CardHistory, "extend", extend_with_metrics)
    return scan_metrics


@pytest.mark.parametrize("kind", [BatchHarness, StreamHarness])
def test_late_row_scans_only_neighbouring_partitions(spark, tmp_path, reads, kind):
    job = kind(StreamTestEnv(spark, tmp_path))
    job.take([make_sale("A", day) for day in range(30) if day != 10])

    # Deliberately corrupt the files in all other partitions so that any read of them fails.
    for file in job.site.books.read(job.history.rows).inputFiles():
        if not any(f"trade_day={date(2024, 1, day)}" in file for day in (10, 12)):
            Path(urlparse(file).path).write_bytes(b"not Parquet")
    job.take([make_sale("A", 10), make_sale("A", 31)])
    assert reads[-1] == {
        "scans": 1,
        "numPartitions": 2,
        "numFiles": 2,
        "numOutputRows": 2,
    }
    assert job.flagged() == [31]


@pytest.mark.parametrize("kind", [BatchHarness, StreamHarness])
def test_invalid_timestamps_and_idle_cards_skip_history_scan(
    spark, tmp_path, reads, kind
):
    job = kind(StreamTestEnv(spark, tmp_path))
    past_ts = datetime(2001, 1, 1)
    future_ts = datetime(2025, 1, 1)
    job.take(
        [
            make_sale("A", 0, past_ts),
            make_sale("A", 2),
            make_sale("A", 3),
            make_sale("A", 5, future_ts),
        ]
    )
    job.take(
        [
            make_sale("A", 1, past_ts + timedelta(hours=1)),
            make_sale("A", 4, datetime(2024, 6, 1)),
        ]
    )
    assert not any(reads)
    assert job.flagged() == []


def generate_session_gap_rows(seed):
    """Generate batches of rows around the session gap threshold, with ties, nulls and extreme dates."""
    rng = Random(seed)
    days = [
        NOON + timedelta(days=day)
        for day in (0, 1, 2, 31, 32, 33, 63, 64, 65, 80, 97, 130)
    ]
    timestamps = [*days, *(day + timedelta(hours=1) for day in days), None]
    timestamps += [
        datetime(1899, 12, 31),
        datetime(1969, 1, 1),
        datetime(2100, 1, 1),
        datetime.max,
    ]
    balances = [None, -1, 1, 2, 2, 3]
    rows = [
        (
            transaction_nr,
            None,
            None,
            rng.choice([*"AAAAABCDEFGHIJ", None]),
            rng.choice(timestamps),
        )
        + tuple(rng.choices(balances, k=3))
        for transaction_nr in range(240)
    ]
    return [
        [*batch, *batch[:5], make_unnumbered_sale("A", 1)]
        for batch in batched(rows, 60)
    ]


@pytest.mark.parametrize("rules", [CLASSIC, CORRECTED], ids=["classic", "corrected"])
def test_incremental_updates_match_full_recompute(spark, tmp_path, rules):
    env, before = StreamTestEnv(spark, tmp_path), Counter()
    for batch_index, rows in enumerate(generate_session_gap_rows(seed=1)):
        env.deliver(rows)
        books = env.books
        changes_df = fraud.load_and_update_findings(books, rules)
        expected = (
            find_anomalies(books.read(LEDGER), rules).drop("difference").toArrow()
        )
        assert count_rows(fraud.read_findings(books)) == count_rows(expected)
        after = count_rows(expected, "finding", "card_id", "transaction_nr")
        changed_keys = (key for key in before | after if before[key] != after[key])
        assert count_rows(changes_df) == {
            (*key, before[key], after[key]): 1 for key in changed_keys
        }
        before = after
        if batch_index == 2:
            compact_table(books, fraud.LEDGER_HISTORY.rows)
    assert books.has(fraud.FINDING_REVISIONS)


def test_stream_alerts_match_sql_across_session_gaps(spark, tmp_path):
    stream = StreamHarness(StreamTestEnv(spark, tmp_path))
    batches = generate_session_gap_rows(seed=2)
    for rows in (*batches[:-1], batches[-1] + batches[0]):
        stream.take(rows)
    assert stream.flagged()


def test_rewrites_only_files_with_retracted_findings(spark, tmp_path):
    job = BatchHarness(StreamTestEnv(spark, tmp_path))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        job.take([make_sale("A", day) for day in range(0, 30, 2)])
    files_before = set(job.site.books.read(ABNORMAL_ACCOUNTS).inputFiles())
    job.take([make_sale("A", 27)])
    assert len(files_before) > 4
    assert (
        len(files_before - set(job.site.books.read(ABNORMAL_ACCOUNTS).inputFiles()))
        == 1
    )
    assert job.flagged() == list(range(2, 28, 2))
    revisions_df = job.site.books.read(fraud.FINDING_REVISIONS)
    assert count_rows(revisions_df, "transaction_nr", "finding", "change") == {
        (28, "account", -1): 1
    }


def test_end_of_day_close_uses_persisted_history(spark, tmp_path, reads):
    job = BatchHarness(
        StreamTestEnv(
            spark, tmp_path, ledger=may_2018.DOWNLOADED_29TH, **may_2018.MASTER_DATA
        )
    )
    fraud.run_fraud_report(job.site.books, keep_history=True)
    job.site.deliver(may_2018.TRANSACTIONS)
    end_of_day_close(job.site.books, datetime(2018, 5, 30, 18), str(tmp_path / "out"))
    assert reads == [{}]
    assert job.flagged() == [4, 5, 6, 6]


@pytest.mark.parametrize("rules", [CLASSIC, CORRECTED], ids=["classic", "corrected"])
def test_refresh_after_replay_checks_only_newly_loaded_rows(
    spark, tmp_path, reads, rules
):
    env = StreamTestEnv(
        spark,
        tmp_path,
        ledger=[make_sale("A", 1), make_sale("A", 3)],
        **may_2018.MASTER_DATA,
    )
    fraud.run_fraud_report(env.books, rules, keep_history=True)
    downloads = [
        (n, NOON + timedelta(days=day), *make_sale("A", n)[2:])
        for n, day in [(2, 6), (5, 8)]
    ]
    env.deliver([*downloads, make_unnumbered_sale("B", 1)])
    replay_settlement(env.books, NOON + timedelta(days=6), 3, rules, days_per_change=2)
    fraud.refresh_findings(env.books, rules)
    findings_df = fraud.read_findings(env.books)
    ledger_df = env.books.read(LEDGER)
    assert [metrics["numPartitions"] for metrics in reads] == [2]
    assert count_rows(findings_df) == count_rows(
        find_anomalies(ledger_df, rules).drop("difference")
    )
    assert values(findings_df.filter("card_id = 'A'"), "transaction_nr") == [5]


def test_selective_card_lookup_prunes_directory_pages(spark, tmp_path):
    books = StreamTestEnv(spark, tmp_path).books
    history = fraud.LEDGER_HISTORY
    cards_df = spark.range(0, 120_000, 1, 1).selectExpr(
        "format_string('%06d', id) AS card_id"
    )
    null_exprs = (
        f"CAST(NULL AS {LEDGER.schema[n].dataType.simpleString()}) {n}"
        for n in history.order
    )
    with books.change() as change, session_settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ):
        history.restart(change, cards_df.selectExpr("card_id", *null_exprs))
    with books.change() as change:
        history.extend(change, create_df(spark, LEDGER, [make_sale("010000", 1)]))

    entries_df = history.entries(books, cards_df.filter("card_id % 10000 = 0"))
    assert count_rows(entries_df.selectExpr("size(days)")) == {(1,): 11, (2,): 1}
    assert (
        collect_scan_metrics(entries_df, history.directory.name)["numOutputRows"]
        < 30_000
    )
    assert history.entries(books, cards_df.filter("card_id % 100 = 0")).count() == 1_200
