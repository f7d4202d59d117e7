"""Detect fraud rings: groups of cards connected by terminals at which they were under-debited."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.fraud import excess
from tillbook.operators.joins import lookup
from tillbook.schemas import UNREADABLE_BALANCE
from tillbook.sources.scratch import materialise


def fraud_rings(ledger: DataFrame) -> DataFrame:
    """Return each linked card with its ring ID (the ring's smallest card ID) and the ring's size.

    A transaction links its card and terminal if the balance fell by less than the amount paid.
    """
    links = materialise(
        ledger.filter((excess() > 0) & (F.col("card_new_value") != UNREADABLE_BALANCE))
        .select("card_id", "terminal_id")
        .dropna()
        .distinct(),
        "ring-links",
    )
    # Connect each card's terminals to its smallest one (the anchor) to get a terminal-only graph.
    card_anchors = materialise(
        links.groupBy("card_id").agg(F.min("terminal_id").alias("anchor")), "ring-cards"
    )
    terminal_edges = lookup(links, card_anchors, "card_id", "inner")
    components = connected_components(
        terminal_edges.selectExpr("terminal_id AS node", "anchor AS other")
    )

    card_roots = lookup(
        card_anchors, components.withColumnRenamed("node", "anchor"), "anchor"
    ).select("card_id", F.coalesce("root", "anchor").alias("root"))
    non_root_counts = components.groupBy("root").agg(F.count("*").alias("others"))
    rings = (
        card_roots.groupBy("root")
        .agg(F.min("card_id").alias("ring_id"), F.count("*").alias("ring_cards"))
        .join(non_root_counts, "root", "left")
        .selectExpr(
            "root", "ring_id", "ring_cards", "1 + coalesce(others, 0) AS ring_terminals"
        )
    )
    return lookup(card_roots, rings, "root", "inner").drop("root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    `edges` holds undirected (`node`, `other`) pairs. Roots themselves are omitted from the result.
    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The edge count never increases, and the iteration
    count grows with the logarithm of a component's size, not with its diameter.
    """
    oriented_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialise(oriented_edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialise(_large_star(edges), "edges")
        edges = materialise(_small_star(edges), "edges")
    return edges.withColumnRenamed("other", "root")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "other")
    rewired = lookup(edges, min_neighbours, "other").selectExpr(
        "node", "coalesce(smallest, other) AS other"
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    rewired = lookup(edges, _smallest_neighbours(edges), "node", "inner").selectExpr(
        "IF(other = smallest, node, other) AS node", "smallest AS other"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (end, is_upper)"
    )
    degree_checks = endpoints.groupBy("end").agg(
        F.expr("bool_or(is_upper) AND count(*) > 1 AS is_tangled")
    )
    return degree_checks.filter("is_tangled").isEmpty()
