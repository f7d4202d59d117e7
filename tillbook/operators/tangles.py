"""Select the oldest chain waiting at a balance without processing a whole card sequentially.

Junctions split a card's history into *segments* (`leg`), each belonging to one chain. Segments are
numbered chronologically, so a chain's first segment id gives its age. A junction emits two *moves*
on per-balance priority queues: it pushes the chain of the segment that ends there, and pops the
oldest chain at its opening balance, if any.

A *stay* is an interval during which a balance's queue is non-empty. If the queue only ever holds
one chain, the next segment continues the previous one, and pointer jumping propagates chain ages
across all such stays in parallel. The other stays are *ambiguous* (`is_crowded`), and depend on
each other only if a chain links them. Linked stays form a *connected component* (`tangle`), and
only moves within the same component must be processed in order.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.operators.ordered import RunningAggregate, with_running_totals
from tillbook.operators.rings import connected_components
from tillbook.sources.scratch import materialise

_BY_BALANCE = ["card_id", "place", "tick"]


def chain_moves(
    junctions: DataFrame, order_by: Sequence[str], max_walk: int
) -> DataFrame:
    """Return the moves of cards where a row continues from a balance shared by another chain.

    Each move has a component id (`tangle`), a sequence number (`tick`), a queue key (`place`), a
    `change` of 1 (push) or -1 (pop), and a segment id (`leg`). A card with at most `max_walk`
    junctions is treated as a single component.
    """
    cards = junctions.groupBy("card_id").agg(
        F.expr("bool_or(opening = left_at) AS is_contested"),
        (F.count("*") > max_walk).alias("is_long"),
    )
    cards = materialise(
        cards.filter("is_contested").drop("is_contested"), "contested-cards"
    )
    contested = materialise(
        lookup(junctions, cards, "card_id", "inner"), "contested-junctions"
    )
    moves = _build_moves(contested, order_by)
    if cards.filter("is_long").isEmpty():
        return moves.drop("is_long")
    moves = materialise(moves, "moves")
    short_card_moves, long_card_moves = (
        moves.filter(cond).drop("is_long") for cond in ("NOT is_long", "is_long")
    )
    return short_card_moves.unionByName(_select_ambiguous_moves(long_card_moves))


def count_switches_to_older_chains(moves: DataFrame) -> DataFrame:
    """Return the `card_id` and number of chain switches for each component.

    A switch is a row that continues from the previous balance but is assigned to an older chain.
    The task functions are nested so that executors do not need this package installed.
    """

    def count_switches(component_moves: Iterable[tuple]) -> int:
        heaps = defaultdict(list)
        chain_by_segment = {}
        last_pushed = None
        switches = 0
        for _, _, queue_key, change, segment, is_continuation in component_moves:
            if change > 0:
                last_pushed = chain_by_segment.pop(segment, segment)
                heappush(heaps[queue_key], last_pushed)
                continue
            chain_by_segment[segment] = heappop(heaps[queue_key])
            switches += is_continuation and chain_by_segment[segment] != last_pushed
            if not heaps[queue_key]:
                del heaps[queue_key]
        return switches

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(False).tolist() for column in batch.columns)
            )
        )
        counts = (
            (card, count_switches(group))
            for (card, _), group in groupby(rows, itemgetter(0, 1))
        )
        for chunk in batched(counts, 10_000):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["card_id", "switches"]
            )

    return (
        moves.repartition("card_id", "tangle")
        .sortWithinPartitions(
            F.xxhash64("card_id", "tangle"), "card_id", "tangle", "tick"
        )
        .select("card_id", "tangle", "place", "change", "leg", "follows_on")
        .mapInArrow(process_partition, "card_id string, switches bigint")
    )


def path_starts(edges: DataFrame) -> DataFrame:
    """Find each segment's root in disjoint paths, given edges from `leg` to its parent `origin`.

    Uses pointer jumping, so each iteration doubles the distance covered. Unresolved segments all
    point to distinct ancestors, so the join has no hot keys regardless of path length.
    """
    frontier = pointers = materialise(
        edges.selectExpr("leg", "origin", "false AS is_start"), "links"
    )
    while not (unresolved := frontier.filter("NOT is_start")).isEmpty():
        ancestors = pointers.selectExpr(
            "leg AS origin", "origin AS further", "is_start"
        )
        joined = unresolved.drop("is_start").join(ancestors, "origin", "left")
        frontier = materialise(
            joined.selectExpr(
                "leg",
                "coalesce(further, origin) AS origin",
                "is_start IS NOT FALSE AS is_start",
            ),
            "links",
        )
        pointers = pointers.filter("is_start").union(frontier)
    return pointers.drop("is_start")


def _build_moves(junctions: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Expand each junction into a push move and, if it matches a chain, a pop move.

    A segment's id is the number of its starting junction. A card's first segment has a negative id.
    """
    numbered = with_running_totals(
        junctions,
        ["card_id", *order_by],
        turn=RunningAggregate(),
        own_turn=RunningAggregate(per=["card_id"]),
    )
    stack_expr = """stack(
        2,
        2 * turn, left_at, 1, IF(own_turn = 1, -turn, turn - 1),
        2 * turn + 1, opening, -1, turn) AS (tick, place, change, leg)"""
    return (
        numbered.selectExpr(
            "*", stack_expr, "opening = left_at AS follows_on", "0L AS tangle"
        )
        .filter("change > 0 OR finds_chain")
        .select(
            "card_id",
            "tangle",
            "tick",
            "place",
            "change",
            "leg",
            "follows_on",
            "is_long",
        )
    )


def _select_ambiguous_moves(moves: DataFrame) -> DataFrame:
    """Return only the moves of ambiguous stays, labelled by connected component.

    Each pushed segment is replaced by its root: the segment that started its chain or last popped
    it from an ambiguous stay.
    """
    moves = materialise(_assign_stay_ids(moves.drop("tangle")), "moves")
    stays = moves.groupBy("place").agg(
        F.expr("max(stock) > 1 AS is_crowded"),
        F.expr("max(leg) AS leg"),
        F.expr("min(leg) AS origin"),
    )
    stays = materialise(stays, "stays")
    roots = path_starts(stays.filter("NOT is_crowded AND leg != origin"))
    ambiguous = (
        lookup(moves, stays.filter("is_crowded").select("place"), "place", "left_semi")
        .join(roots, "leg", "left")
        .withColumn("leg", F.coalesce("origin", "leg"))
    )
    ambiguous = materialise(ambiguous.drop("origin", "stock"), "crowded-moves")
    edges = ambiguous.groupBy("leg").agg(
        F.min("place").alias("node"), F.max("place").alias("other")
    )
    components = connected_components(edges).selectExpr(
        "node AS place", "root AS tangle"
    )
    return lookup(ambiguous, components, "place").withColumn(
        "tangle", F.coalesce("tangle", "place")
    )


def _assign_stay_ids(moves: DataFrame) -> DataFrame:
    """Add the queue size after each move as `stock`, and replace `place` with the stay id."""
    with_sizes = with_running_totals(
        moves, _BY_BALANCE, stock=RunningAggregate("change", ["card_id", "place"])
    )
    stay_id = RunningAggregate("IF(change > 0 AND stock = 1, 1, 0)")
    numbered = with_running_totals(
        materialise(with_sizes, "stocks"), _BY_BALANCE, stay=stay_id
    )
    return numbered.drop("place").withColumnRenamed("stay", "place")
