"""Splitting a card's intersecting chains into independent groups matches a sequential scan."""

from random import Random

from tests.support import count_rows, create_df
from tests.test_fraud import brute_force_chains
from tillbook.operators.chains import (
    STEP_ORDER,
    balance_steps,
    cloned_card_chains,
    junctions,
)
from tillbook.operators.tangles import (
    chain_moves,
    path_starts,
    count_switches_to_older_chains,
)
from tillbook.schemas import LEDGER
from tillbook.sources.scratch import materialise


def create_ledger_df(spark, steps):
    rows = [
        (txn_id, None, None, card, "2024-01-01", opening, None, closing)
        for txn_id, (card, opening, closing) in enumerate(steps)
    ]
    return create_df(spark, LEDGER, rows)


def test_path_starts_maps_each_leg_to_its_root(spark):
    paths = [[-1, *range(2, 70, 2)], [1, 3], list(range(5, 22, 2))]
    edges = [(leg, origin) for path in paths for origin, leg in zip(path, path[1:])]
    starts_df = path_starts(spark.createDataFrame(edges, "leg long, origin long"))
    assert count_rows(starts_df) == {
        (leg, path[0]): 1 for path in paths for leg in path[1:]
    }


def test_split_and_unsplit_cards_match_brute_force(spark, as_if_huge):
    rng, steps, last_balance = Random(1), [], {}
    balance_limits = {
        "dense": 6,
        "loose": 60,
        "sparse": 600,
        **{f"short {n}": 4 for n in range(20)},
    }
    for card in rng.choices(list(balance_limits), [60, 60, 60, *[1] * 20], k=3_000):
        random_opening, closing = (
            rng.randrange(-1, balance_limits[card]) for _ in range(2)
        )
        steps.append(
            (
                card,
                last_balance.get(card, 0) if rng.random() < 0.5 else random_opening,
                closing,
            )
        )
        last_balance[card] = closing
    ledger_df = create_ledger_df(spark, steps)
    assert count_rows(cloned_card_chains(ledger_df, max_walk=12)) == brute_force_chains(
        ledger_df
    )


def test_long_card_history_scans_only_junctions_in_independent_groups(spark):
    # Repeated 40 times: two clones alternate until the newer one passes the older one's balance.
    pattern = [(start - n, start - n - 1) for n in range(10) for start in (20, 40)] + [
        (30, 10),
        (10, 5),
    ]
    steps = [
        ("hot", base + old, base + new)
        for base in range(0, 4_000, 100)
        for old, new in pattern
    ]
    ledger_df = create_ledger_df(spark, steps)
    junctions_df = materialise(junctions(balance_steps(ledger_df)), "junctions")
    moves_df = chain_moves(junctions_df, STEP_ORDER, max_walk=100)
    assert list(count_rows(moves_df, "tangle").values()) == [3] * 40
    assert count_rows(count_switches_to_older_chains(moves_df)) == {("hot", 1): 40}
    assert brute_force_chains(ledger_df) == {("hot", 880, 80, 40 * 18 + 40): 1}
