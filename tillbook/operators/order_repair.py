"""Reconstruct a card's transaction order from its balances when timestamps are unreliable.

A row with a missing or invalid timestamp sorts to one end of its card's history. This causes two
balance discontinuities, at its sorted position and at its true one, and both look like fraud.

Rows with trusted timestamps keep their order. Suspect rows are chained into runs in which each
opening balance equals the previous closing balance. Each run is then inserted after a trusted row
with an unmatched closing balance or, failing that, before one with an unmatched opening balance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.fraud import CARD_ORDER, follows_known_balance, jump
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import (
    RunningAggregate,
    with_previous,
    with_row_numbers,
    with_running_totals,
)
from tillbook.sources.scratch import materialise

_POSITION_COLUMNS = [*(f"at_{name}" for name in CARD_ORDER), "side", "head", "depth"]


def card_order_repair(ledger: DataFrame, stale_after_days: int = 180) -> DataFrame:
    """Deduplicate and reorder the transactions of every card that has a suspect timestamp.

    `clock` is 'trusted', 'missing', 'ahead' (after the download) or 'stale' (more than
    `stale_after_days` before it). `position` is the repaired position in the card's history.
    `estimated_date` is the row's own timestamp if trusted, otherwise that of the trusted row it
    was inserted next to. `break_before` and `break_after` flag a balance discontinuity in
    timestamp order and repaired order respectively; `break_before` alone is a false positive.
    """
    histories = _suspect_clock_histories(ledger, stale_after_days)
    balance_stats = materialise(_balance_levels(histories), "balance-levels")
    repositioned = _place_runs(
        _link_into_runs(histories.filter("clock != 'trusted'"), balance_stats),
        balance_stats,
    )

    trusted = histories.filter("clock = 'trusted'").withColumns(
        {
            "place": F.struct(*CARD_ORDER),
            "side": F.lit(0),
            "estimated_date": F.col(CARD_ORDER[0]),
        }
    )
    detail_cols = [*CARD_ORDER, "clock", "estimated_date", "break_before"]
    reordered = trusted.unionByName(repositioned, allowMissingColumns=True).selectExpr(
        "card_id",
        *(f"place.{name} AS at_{name}" for name in CARD_ORDER),
        *_POSITION_COLUMNS[-3:],
        *detail_cols,
    )
    numbered = with_row_numbers(
        materialise(reordered, "places"), _POSITION_COLUMNS, "position", ["card_id"]
    )
    numbered = materialise(
        numbered.select("card_id", "position", *detail_cols), "repaired-order"
    )
    return with_previous(numbered, ["card_id"], ["position"]).select(
        *numbered.columns, _is_balance_discontinuity().alias("break_after")
    )


def _is_balance_discontinuity() -> Column:
    return F.coalesce(follows_known_balance() & (jump() != 0), F.lit(False))


def _suspect_clock_histories(ledger: DataFrame, stale_after_days: int) -> DataFrame:
    transaction_date = F.col("transaction_date")
    download_date = F.col("download_date")
    clock_status = (
        F.when(transaction_date.isNull(), "missing")
        .when(transaction_date > download_date, "ahead")
        .when(F.datediff(download_date, transaction_date) > stale_after_days, "stale")
        .otherwise("trusted")
    )
    df = ledger.filter("card_id IS NOT NULL").select(
        "card_id", *CARD_ORDER, clock_status.alias("clock")
    )
    suspect_cards = df.filter("clock != 'trusted'").select("card_id").distinct()
    # 'trusted' sorts last, so min() marks a transaction as suspect if any of its downloads is.
    histories = (
        lookup(df, suspect_cards, "card_id", "left_semi")
        .groupBy("card_id", *CARD_ORDER)
        .agg(F.min("clock").alias("clock"))
    )
    lagged = with_previous(materialise(histories, "histories"), ["card_id"], CARD_ORDER)
    return materialise(
        lagged.select(*df.columns, _is_balance_discontinuity().alias("break_before")),
        "histories",
    )


def _balance_levels(histories: DataFrame) -> DataFrame:
    """Aggregate trusted openings and closings per card and balance, and flag suspect closings.

    A positive `surplus` means that more trusted rows close at the balance than open at it.
    """
    balance_events = histories.selectExpr(
        "card_id",
        "clock = 'trusted' AS trusted",
        "card_old_value != card_new_value AS moves",
        f"struct({', '.join(CARD_ORDER)}) AS place",
        "stack(2, card_old_value, -1, card_new_value, 1) AS (balance, direction)",
    )
    return balance_events.groupBy("card_id", "balance").agg(
        F.expr("sum(IF(trusted, direction, 0)) AS surplus"),
        F.expr("max(place) FILTER (WHERE trusted AND direction = 1) AS last_closing"),
        F.expr("min(place) FILTER (WHERE trusted AND direction = -1) AS first_opening"),
        F.expr(
            "bool_or(NOT trusted AND direction = 1 AND moves IS NOT FALSE) AS is_run_into"
        ),
    )


def _link_into_runs(suspect_df: DataFrame, balance_stats: DataFrame) -> DataFrame:
    """Chain suspect rows into runs, adding the run's `head` and the row's `depth` within it.

    The n-th row to open at a balance follows the n-th to close at it, so rows are matched one to
    one. Rows that leave the balance unchanged rank first as openers and last as closers, so they
    chain together. The first opener gets no parent if it should follow a trusted row instead.
    """
    flagged = suspect_df.withColumns(
        {
            "moves": F.expr("NOT card_old_value <=> card_new_value"),
            "stays": F.expr("card_old_value <=> card_new_value"),
        }
    )
    opening_key = ["card_id", "card_old_value"]
    order_by = [*opening_key, "moves"]
    ranked = with_running_totals(
        flagged, order_by, id=RunningAggregate(), turn=RunningAggregate(per=opening_key)
    )
    ranked = materialise(ranked, "doubtful-rows")
    closers = with_row_numbers(
        ranked.select("card_id", "card_new_value", "stays", "id"),
        ["stays", "id"],
        "turn",
        per=["card_id", "card_new_value"],
    ).selectExpr("card_id", "card_new_value AS balance", "turn", "id AS parent")
    openers = lookup(
        ranked.selectExpr("card_id", "card_old_value AS balance", "turn", "id"),
        balance_stats,
        ["card_id", "balance"],
    ).withColumn("turn", F.expr("turn - IF(surplus > 0 OR NOT is_run_into, 1, 0)"))
    parents = openers.join(closers, ["card_id", "balance", "turn"], "left").select(
        "id", "parent"
    )
    return ranked.join(_trace_to_heads(parents), "id", "left").select(
        *suspect_df.columns, F.coalesce("head", "id").alias("head"), "depth"
    )


def _trace_to_heads(parents: DataFrame) -> DataFrame:
    """Resolve each `id` to the `head` of its linked list and its `depth`, using pointer jumping.

    Rows in a cycle have no head and are dropped.
    """
    pointers = parents.selectExpr(
        "id",
        "coalesce(parent, id) AS head",
        "IF(parent IS NULL, 0L, 1L) AS depth",
        "parent IS NULL AS is_traced",
    )
    unresolved_count = None
    while True:
        pointers = materialise(pointers, "run-steps")
        previous_count = unresolved_count
        unresolved_count = pointers.filter("NOT is_traced").count()
        if unresolved_count in (0, previous_count):
            return pointers.filter("is_traced").drop("is_traced")
        next_pointers = pointers.toDF("head", "next_head", "next_depth", "is_traced")
        updated_pointers = (
            pointers.filter("NOT is_traced")
            .drop("is_traced")
            .join(next_pointers, "head")
            .selectExpr(
                "id", "next_head AS head", "depth + next_depth AS depth", "is_traced"
            )
        )
        pointers = pointers.filter("is_traced").unionByName(updated_pointers)


def _place_runs(df: DataFrame, balance_stats: DataFrame) -> DataFrame:
    """Add each run's insertion point (`place`, `side`). Unmatched runs sort by their head row."""
    df = materialise(df, "runs")
    depth = F.coalesce("depth", F.lit(0))
    runs = df.groupBy("card_id", "head").agg(
        F.min_by(F.struct(*CARD_ORDER), depth).alias("start"),
        F.max_by("card_new_value", depth).alias("closing"),
    )
    opening_stats = balance_stats.selectExpr(
        "card_id", "balance AS opening", "surplus > 0 AS is_left", "last_closing"
    )
    closing_stats = balance_stats.selectExpr(
        "card_id", "balance AS closing", "surplus < 0 AS is_awaited", "first_opening"
    )
    runs = runs.withColumn("opening", F.col("start.card_old_value"))
    runs = lookup(runs, opening_stats, ["card_id", "opening"])
    runs = lookup(runs, closing_stats, ["card_id", "closing"])

    # A run with no net balance change can be inserted next to any trusted row at that balance.
    side = F.expr("""CASE WHEN is_left THEN 1
                WHEN is_awaited THEN -1
                WHEN opening = closing AND last_closing IS NOT NULL THEN 1
                WHEN opening = closing AND first_opening IS NOT NULL THEN -1
                ELSE 0 END""")
    neighbour = F.when(side == 1, F.col("last_closing")).when(
        side == -1, F.col("first_opening")
    )
    insertion_points = runs.select(
        "head",
        side.alias("side"),
        F.coalesce(neighbour, "start").alias("place"),
        neighbour["transaction_date"].alias("estimated_date"),
    )
    return lookup(df, insertion_points, "head", "inner")
