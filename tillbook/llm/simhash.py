"""Near-duplicate clustering using SimHash fingerprints and pigeonring filtering."""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.groups import group_round_robin
from tillbook.llm.pigeonring import (
    BITS,
    RingSegments,
    link_within_buckets,
    union_components,
)
from tillbook.llm.selection import repeat_rows
from tillbook.llm.texts import apply_text_udf
from tillbook.operators.joins import lookup
from tillbook.operators.rings import connected_components
from tillbook.sources.scratch import materialise

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_LINKS_PER_TASK = 2_000_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased and duplicate shingles count. Text shorter than a shingle forms one.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash_classes(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint`, `component_id` and text `digest`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the connected component. Fingerprints are deduplicated before the search.

    Null or blank texts have fingerprint 0, which is matched like any other. Returns one row per
    input row, including duplicates. Rows with a null id can connect others but do not determine
    `component_id`. Other columns are ignored, long texts are never truncated, and empty input gives
    empty output.
    """
    return _cluster_fingerprints(
        docs, shingle_words, max_distance, max_bucket_size
    ).drop("root")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Compute `simhash_classes` plus a `root` that is unique per cluster even when ids collide."""

    def fingerprint_batch(texts: list[bytes]) -> list[int]:
        return [fingerprint(text, shingle_words) for text in texts]

    fingerprints = docs.select(
        F.col("doc_id").cast("long"),
        apply_text_udf(fingerprint_batch, "long", F.col("text")).alias("fingerprint"),
        _digest().alias("digest"),
    )
    fingerprints = materialise(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min("doc_id").alias("first")
    )
    nodes = materialise(nodes, "distinct-fingerprints")

    components = connected_components(
        find_near_duplicate_edges(nodes.select("node"), max_distance, max_bucket_size)
    )
    node_roots = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_ids = node_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    assignments = lookup(
        node_roots, component_ids, "root", "inner", sample_from=components
    )
    assignments = assignments.selectExpr("node AS fingerprint", "component_id", "root")
    return lookup(fingerprints, assignments, "fingerprint", "inner").select(
        "doc_id", "fingerprint", "component_id", "digest", "root"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each `simhash_classes` cluster, with all its columns.

    Unrelated texts that share an id are both kept. Clusters with only null ids keep one row per
    distinct text.
    """
    clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    representatives = (
        clusters.filter("doc_id <=> component_id")
        .groupBy("root", "doc_id", F.when(F.isnull("doc_id"), F.col("digest")))
        .agg(F.min("digest").alias("digest"), F.lit(1).alias("copies"))
    )
    return repeat_rows(docs, _digest(), representatives)


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Return edges (`node`, `other`) with the connectivity of all close distinct fingerprint pairs.

    Buckets larger than `max_bucket_size` are never collected. They are split further using a new
    ring over their unmasked bits, without losing any matching pair.
    """
    # This minimum guarantees that an oversized bucket has enough unmasked bits for another ring.
    max_bucket_size = max(max_bucket_size, 1 << max_distance + 1)

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["nodes"].flatten().to_numpy()
            bucket_ids = batch["nodes"].value_parent_indices().to_numpy()
            endpoints = link_within_buckets(
                values.view(np.uint64), bucket_ids, max_distance
            )
            yield pa.record_batch(
                [values[indices] for indices in endpoints], ["node", "other"]
            )

    pending = nodes.withColumn("mask", F.lit(0).cast("long"))
    masks = [0]
    buckets_by_level = []
    while masks:
        entries = _split_buckets(pending, masks, max_distance)
        sizes = entries.groupBy("mask", "key").count()
        oversized = materialise(
            sizes.filter(F.col("count") > max_bucket_size), "crowded-buckets"
        )
        if masks := [row.mask for row in oversized.select("mask").distinct().collect()]:
            pending = materialise(
                lookup(entries, oversized, ["mask", "key"], "left_semi"), "crowd"
            )
            entries = lookup(entries, oversized, ["mask", "key"], "left_anti")
        buckets_by_level.append(
            entries.groupBy("mask", "key").agg(F.collect_list("node").alias("nodes"))
        )

    candidate_buckets = (
        reduce(DataFrame.union, buckets_by_level)
        .filter(F.size("nodes") > 1)
        .select("nodes")
    )
    return _contract_edges(
        materialise(
            candidate_buckets.mapInArrow(find_bucket_edges, "node long, other long"),
            "links",
        )
    )


def _split_buckets(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Explode each `node` into one row per child bucket mask of its `mask`, one of `masks`."""
    child_masks = F.lit(None)
    for mask in masks:
        signed_masks = np.array(
            RingSegments(max_distance, mask % 2**BITS).bucket_masks(), np.uint64
        ).view("i8")
        mask_array = F.array(
            *(F.lit(child).cast("long") for child in signed_masks.tolist())
        )
        child_masks = F.when(F.col("mask") == mask, mask_array).otherwise(child_masks)
    entries = entries.select("node", F.explode(child_masks).alias("mask"))
    # Deduplicate because different rings can produce the same mask.
    entries = entries.distinct() if len(masks) > 1 else entries
    return entries.withColumn("key", F.col("node").bitwiseAND(F.col("mask")))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each bounded partition of edges into star graphs to save passes over all edges."""

    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.stack(
            [partition["node"].to_numpy(), partition["other"].to_numpy()]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = union_components(np.arange(len(nodes)), *indices.reshape(2, -1))
        return pa.table({"node": nodes, "other": nodes[roots]})

    num_partitions = max(1, ceil(edges.count() / _LINKS_PER_TASK))
    keyed_edges = edges.withColumn(
        "share", F.pmod(F.hash("node"), F.lit(num_partitions))
    )
    return group_round_robin(keyed_edges, "share", num_partitions).applyInArrow(
        contract_partition, "node long, other long"
    )


def _digest() -> Column:
    return F.xxhash64("text")
