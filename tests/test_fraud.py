"""Hand-computed and brute-force tests for balance checks, fraud rings and cloned cards."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest

from tests import may_2018
from tests.support import count_rows, create_df, values, write_tables
from tillbook import CLASSIC, CORRECTED, Books
from tillbook.operators.chains import balance_steps, cloned_card_chains, junctions
from tillbook.operators.rings import fraud_rings
from tillbook.plans.fraud import (
    run_fraud_report,
    load_and_update_findings,
    read_findings,
)
from tillbook.plans.loading import load_feed
from tillbook.plans.replay import replay_settlement
from tillbook.plans.settlement import daily_settlement
from tillbook.queries import fraud as queries
from tillbook.schemas import ABNORMAL_ACCOUNTS, ABNORMAL_TRANSACTIONS, LEDGER
from tillbook.streaming.feed import read_feed_stream
from tillbook.streaming.ingest import stream_ingest


@pytest.mark.parametrize(
    ("rules", "accounts", "transactions"),
    [(CLASSIC, [4, 6], [5, 6]), (CORRECTED, [4, 6, 9], [3, 5, 6, 8, 9])],
)
def test_report_stores_expected_findings_idempotently(
    spark, tmp_path, rules, accounts, transactions
):
    books = Books.open(
        spark, write_tables(tmp_path, ledger=may_2018.TRANSACTIONS)
    ).fork()
    run_fraud_report(books, rules)
    run_fraud_report(books, rules)
    assert values(books.read(ABNORMAL_ACCOUNTS), "transaction_nr") == accounts
    assert values(books.read(ABNORMAL_TRANSACTIONS), "transaction_nr") == transactions
    row = books.read(ABNORMAL_ACCOUNTS).filter("transaction_nr = 4").head()
    assert row == (
        4,
        None,
        None,
        "A",
        datetime(2018, 5, 28, 12),
        40,
        0.5,
        39.5,
        None,
        None,
        None,
    )


@pytest.mark.parametrize("rules", [CLASSIC, CORRECTED])
def test_incremental_update_matches_full_report(spark, as_if_huge, messy_dir, rules):
    books = Books.open(spark, messy_dir).fork()
    run_fraud_report(books, rules, keep_history=True)
    assert (
        not load_and_update_findings(books, rules).filter("count_after = 0").isEmpty()
    )
    incremental_findings = count_rows(read_findings(books))
    run_fraud_report(books, rules)
    assert incremental_findings == count_rows(read_findings(books))


@pytest.mark.parametrize(
    ("other_job", "is_noted"),
    [
        (load_feed, True),
        (lambda books: daily_settlement(books, datetime(2018, 5, 30, 18)), True),
        (lambda books: replay_settlement(books, datetime(2018, 5, 30), 1), True),
        (
            lambda books: stream_ingest(
                books, read_feed_stream(books)
            ).awaitTermination(),
            False,
        ),
        (lambda books: run_fraud_report(books, CORRECTED), True),
    ],
    ids=["load", "daily job", "replay", "stream", "other rules"],
)
def test_incremental_update_handles_jobs_run_since_last_report(
    spark, tmp_path, other_job, is_noted
):
    tables = {"ledger": may_2018.DOWNLOADED_29TH, "feed": may_2018.TRANSACTIONS}
    books = Books.open(
        spark, write_tables(tmp_path, **tables, **may_2018.MASTER_DATA)
    ).fork()
    run_fraud_report(books, keep_history=True)
    other_job(books)
    assert ("unchecked_loads" in books.notes(LEDGER)) == is_noted
    load_and_update_findings(books)
    assert values(read_findings(books), "transaction_nr") == [4, 5, 6, 6]


def brute_force_rings(ledger):
    rings = []
    for row in ledger.collect():
        opening = row.card_old_value
        amount = row.transaction_amount
        closing = row.card_new_value
        if (
            None in (row.card_id, row.terminal_id, opening, amount, closing)
            or closing == -1
        ):
            continue
        if closing > opening - amount:
            edge = {("card", row.card_id), ("terminal", row.terminal_id)}
            merged = edge.union(*(ring for ring in rings if ring & edge))
            rings = [*(ring for ring in rings if not ring & edge), merged]
    expected = Counter()
    for ring in rings:
        cards = [node_id for node_type, node_id in ring if node_type == "card"]
        expected.update(
            (card, min(cards), len(cards), len(ring) - len(cards)) for card in cards
        )
    return expected


def brute_force_chains(ledger):
    columns = [
        "card_id",
        "transaction_date",
        "transaction_nr",
        "card_old_value",
        "card_new_value",
    ]
    histories = defaultdict(list)
    for card, _, _, opening, closing in sorted(
        r for r in count_rows(ledger, *columns) if None not in r
    ):
        histories[card].append((opening, closing))
    expected = Counter()
    for card, history in histories.items():
        chain_balances = []
        previous_chain = None
        switches = 0
        for opening, closing in history:
            if opening in chain_balances:
                chain = chain_balances.index(opening)
                chain_balances[chain] = closing
                switches += chain != previous_chain
            else:
                chain = len(chain_balances)
                chain_balances.append(closing)
            previous_chain = chain
        if switches:
            expected[card, len(history), len(chain_balances), switches] = 1
    return expected


@pytest.mark.parametrize(
    ("query", "brute_force"),
    [
        (queries.fraud_rings, brute_force_rings),
        (queries.cloned_card_chains, brute_force_chains),
    ],
)
class TestAgainstBruteForce:
    def test_typical_tables(self, spark, test_data, query, brute_force):
        data_dir = str(test_data / "sf0.01")
        assert count_rows(query(spark, data_dir)) == brute_force(
            Books.open(spark, data_dir).read(LEDGER)
        )

    def test_messy_skewed_tables(
        self, spark, as_if_huge, messy_dir, query, brute_force
    ):
        ledger = Books.open(spark, messy_dir).read(LEDGER)
        assert count_rows(query(spark, messy_dir)) == brute_force(ledger)

    def test_empty_tables(self, spark, tmp_path, query, brute_force):
        assert query(spark, write_tables(tmp_path)).isEmpty()


def test_rings_span_long_paths_and_distinguish_card_ids_from_terminal_ids(spark):
    node_ids = [f"{number:03d}" for number in Random(0).sample(range(150), 150)]
    edges = [
        (f"c{src}", dst) for src, dst in zip(node_ids * 2, [*node_ids, *node_ids[1:]])
    ]
    edges += [("x", "y"), ("y", "x")]
    ledger = create_df(
        spark,
        LEDGER,
        [(1, None, terminal, card, None, 9, 2, 8) for card, terminal in edges],
    )
    result = count_rows(fraud_rings(ledger))
    assert result == brute_force_rings(ledger)
    assert {ring[1:] for ring in result} == {
        ("c000", 150, 150),
        ("x", 1, 1),
        ("y", 1, 1),
    }


def test_chains_match_brute_force_with_frequent_balance_collisions(spark, as_if_huge):
    rng, rows, balances = Random(0), [], {}
    for txn_nr in range(25_000):
        card = rng.choice(["hot", "hot", "warm", f"card {rng.randrange(400)}"])
        opening = balances.get(card, 0) if rng.random() < 0.85 else rng.randrange(-1, 9)
        balances[card] = rng.choice([opening, rng.randrange(-1, 9)])
        timestamp = datetime(2024, 1, 1) + timedelta(seconds=txn_nr // 3)
        rows.append(
            (txn_nr, None, None, card, timestamp, opening, None, balances[card])
        )
    ledger = create_df(spark, LEDGER, rows + rows[:500])
    assert count_rows(cloned_card_chains(ledger)) == brute_force_chains(ledger)


def test_skewed_card_balance_breaks_span_partitions_without_sequential_traversal(
    spark, as_if_huge
):
    # Two clones of one card alternate transactions, each with its own balance.
    opening_balances = (10_000 * (1 + i % 2) - i // 2 for i in range(2_000))
    rows = [
        (n, None, None, "hot", "2024-01-01", opening, 1, opening - 1)
        for n, opening in enumerate(opening_balances)
    ]
    ledger = create_df(spark, LEDGER, rows)
    junctions_df = junctions(balance_steps(ledger))
    partition_counts = count_rows(
        junctions_df.selectExpr(
            "spark_partition_id() AS task", "opening = left_at AS walk"
        )
    )
    assert max(partition_counts.values()) < 500 and not any(
        needs_traversal for _, needs_traversal in partition_counts
    )
    assert count_rows(cloned_card_chains(ledger)) == {("hot", 2_000, 2, 1_998): 1}
