"""Distinguish cloned cards from topped-up cards by tracing balance chains.

A card's rows are assigned to chains in time order: a row extends the oldest chain that ends at its
opening balance, or else starts a new one. A top-up starts a chain and the old one never resumes.
Two copies of a card in concurrent use make the history *switch* between chains.

At a *break*, where the opening balance differs from the previous closing balance, the active chain
becomes inactive and an inactive chain ending at the opening balance resumes. A running count per
card and balance shows whether one exists, so sliced windows can identify every new chain and every
switch at a break. Chain age matters only when a row is not a break but an inactive chain also ends
at its opening balance. That case depends on all earlier assignments involving those chains, and is
handled by `tangles`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import cents
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import with_previous, with_stock
from tillbook.operators.tangles import chain_moves, count_switches_to_older_chains
from tillbook.sources.scratch import materialise

STEP_ORDER = ["transaction_date", "transaction_nr", "opening", "closing"]


def cloned_card_chains(ledger: DataFrame, max_walk: int = 1_000_000) -> DataFrame:
    """Return the cards that switch between chains, with their row, chain and switch counts.

    A card whose chains intersect is traversed in one pass if it has at most `max_walk` junctions.
    Larger cards are first split into groups of interdependent junctions, with the same result.
    """
    steps = materialise(balance_steps(ledger), "card-steps")
    junction_rows = materialise(junctions(steps), "junctions")
    switch_counts = count_switches_to_older_chains(
        chain_moves(junction_rows, STEP_ORDER, max_walk)
    )
    partial_counts = (
        steps.selectExpr("card_id", "1L AS row_count", "0L AS chains", "0L AS switches")
        .union(
            junction_rows.filter("opening != left_at").selectExpr(
                "card_id", "0L", "IF(finds_chain, 0L, 1L)", "IF(finds_chain, 1L, 0L)"
            )
        )
        .union(switch_counts.selectExpr("card_id", "0L", "0L", "switches"))
    )
    return (
        partial_counts.groupBy("card_id")
        .agg(*(F.sum(name).alias(name) for name in partial_counts.columns[1:]))
        .withColumn("chains", F.col("chains") + 1)
        .filter("switches > 0")
    )


def balance_steps(ledger: DataFrame) -> DataFrame:
    """Return distinct non-null rows in cents, with the previous closing balance as `left_at`."""
    complete_rows = ledger.select(
        "card_id",
        "transaction_date",
        "transaction_nr",
        cents(F.col("card_old_value")).alias("opening"),
        cents(F.col("card_new_value")).alias("closing"),
    ).dropna()
    return with_previous(
        complete_rows, ["card_id"], STEP_ORDER, distinct=True
    ).selectExpr(
        "card_id",
        *STEP_ORDER,
        "previous_closing AS left_at",
        "previous_opening = previous_closing AS follows_free_row",
    )


def junctions(steps: DataFrame) -> DataFrame:
    """Return the breaks, plus other steps with an inactive chain ending at their opening balance.

    A continuous step is unambiguous if the previous step left the balance unchanged, because that
    step already selected the oldest chain at this balance.
    """
    breaks = steps.filter("opening != left_at")
    chain_ends = breaks.select("card_id", "left_at").distinct()
    continuous_steps = steps.filter("opening = left_at AND NOT follows_free_row")
    matched = lookup(continuous_steps, chain_ends, ["card_id", "left_at"], "left_semi")
    cols = ["card_id", *STEP_ORDER, "left_at"]
    events = breaks.selectExpr(
        *cols, "stack(2, left_at, 1, opening, -1) AS (balance, change)"
    )
    events = materialise(
        events.union(matched.selectExpr(*cols, "opening", "0")), "balance-events"
    )
    return (
        with_stock(events, ["card_id", "balance"], STEP_ORDER, "change")
        .filter("change < 0 OR (change = 0 AND stock > 0)")
        .selectExpr(*cols, "stock > 0 AS finds_chain")
    )
