"""Exact substring deduplication using fixed-size blocks as anchors.

Each document is split into blocks of half a window, so every window contains a complete block. The
blocks form an index that is probed with every n-gram of the same length. Hits are then extended
word by word in both directions, first within their shard and then across shards, and windows that
occur earlier are merged into maximal duplicate spans. Hashes only generate candidates; matches are
verified against the actual words.

A window may contain several hits. It is assigned to the one with the lowest hash, its *pivot*, so
identical windows share a pivot and adjacent windows are shuffled together as one run of words. A
hot block (`_IS_CROWDED`) would skew its bucket and is never used as a pivot: its windows use a
rarer block or, if they have none, are distributed across the buckets individually.

Documents are partitioned into shards once; after that, only candidate runs of text are shuffled.
Shards and buckets exchange packets that contain each key and each run only once.
"""

from itertools import pairwise
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from tillbook.llm.extension import (
    WindowRuns,
    WordSequence,
    expand_runs,
    find_consecutive_runs,
)
from tillbook.llm.groups import group_round_robin
from tillbook.llm.packets import PacketRouter
from tillbook.llm.texts import rolling_hashes, utf8
from tillbook.operators.ordered import repeated
from tillbook.session import get_shuffle_partitions

# A probe packs 29 bits of a block's hash and three flags. Other hash bits select its bucket. A hash
# collision costs one extra candidate run but does not affect the result.
_IS_ANCHOR = 1
_IS_REPEATED = 2
_IS_CROWDED = 4
_FLAG_BITS = 3
_KEY_BITS = 29
# Hot-block thresholds: occurrences within one shard, and number of shards containing the block.
_CROWD_IN_SHARD, _CROWD_OF_SHARDS = 64, 1_024
_LAST_ID = np.iinfo(np.int64).max

# Bytes of text per shard and per direct packet. The target packet size amortises per-row overhead.
# Below the minimum, relaying is cheaper even though it sends everything twice.
_SMALLEST_SHARD = 8 << 20
_LARGEST_SHARD = 128 << 20
_BYTES_PER_PACKET, _MIN_BYTES_PER_PACKET = 512, 16

_PROBES = {"probes": np.uint32}
_STRETCHES = {
    "doc_ids": np.int64,
    "places": np.uint32,
    "pivots": np.uint32,
    "words": bytes,
}
_REPEATS = {"starts": np.uint32, "windows": np.uint32}

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>,"
    " text binary, copies long"
)


def remove_repeats(
    docs: DataFrame, window_words: int = 20, shard_bytes: int | None = None
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also occurs earlier.

    Earlier means in a smaller `doc_id`, or at a lower position in the same document; all windows
    are evaluated against the original input. Returns `doc_id`, `n_words`, `n_removed`, the removed
    `spans` (zero-based word positions, end exclusive) and `text`, the remaining words joined by
    single spaces. Windows match only if their words are byte-identical.

    A null text has no words. Each input row produces one output row. Null ids sort last, and rows
    sharing an id are ordered deterministically, so a duplicate row counts as a repeat of the first.
    Other columns are ignored, and empty input produces empty output. A task holds about
    `shard_bytes` of text at a time (by default from `shard_size`), or more if a single text is
    longer, since texts are never split. Duplicate texts are distributed across shards by id. Fully
    identical rows cannot be, so if they would overflow a shard they are aggregated before the
    shuffle into two representative rows.
    """
    block_words = (window_words + 1) // 2
    texts = docs.select(F.col("doc_id").cast("long"), utf8(F.col("text")).alias("text"))
    texts, corpus_bytes = _collapse_duplicates(texts, shard_bytes or _SMALLEST_SHARD)
    shard_bytes = shard_bytes or shard_size(corpus_bytes)
    num_shards = max(
        ceil(corpus_bytes / shard_bytes),
        min(get_shuffle_partitions(docs.sparkSession), 8),
    )
    router = PacketRouter(
        num_shards,
        (
            ceil(sqrt(num_shards))
            if shard_bytes < _MIN_BYTES_PER_PACKET * num_shards
            else 1
        ),
    )

    def build_probes(rows: pa.Table) -> pa.Table:
        return _Shard(rows, block_words, router).probes()

    def extend_in_shard(rows: pa.Table, hits: pa.Table) -> pa.Table:
        return _Shard(rows, block_words, router).extend(hits, window_words)

    def extend_in_bucket(packets: pa.Table) -> pa.Table:
        return _find_repeats(packets, router, block_words, window_words)

    def remove_spans(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        positions = expand_runs(*router.unpack(repeats, _REPEATS)[1:])
        return _without_repeats(_sort_documents(rows), positions, window_words)

    def group_by_shard() -> GroupedData:
        # Spark shuffles the texts once and reads that shuffle three times. Range partitioning on
        # the hash keeps the order of rows sharing an id independent of the shard count.
        hashed_df = texts.withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 32)
        )
        shard_id = F.shiftright(F.col("draw") * num_shards, 32).cast("int")
        return group_round_robin(
            hashed_df.withColumn("shard", shard_id), "shard", num_shards
        )

    probes = router.deliver(
        group_by_shard().applyInArrow(build_probes, router.schema(_PROBES)), _PROBES
    )
    hits = probes.applyInArrow(
        lambda packets: _find_hits(packets, router), router.schema(_PROBES)
    )
    shards_with_hits = group_by_shard().cogroup(router.deliver(hits, _PROBES))
    candidate_runs = shards_with_hits.applyInArrow(
        extend_in_shard, router.schema(_STRETCHES, _REPEATS)
    )
    runs_by_bucket = router.deliver(candidate_runs, _STRETCHES, _REPEATS)
    repeats = runs_by_bucket.applyInArrow(extend_in_bucket, router.schema(_REPEATS))
    deduplicated_df = (
        group_by_shard()
        .cogroup(router.deliver(repeats, _REPEATS))
        .applyInArrow(remove_spans, _RESULT)
    )
    return repeated(deduplicated_df, "copies").withColumn(
        "text", F.col("text").cast("string")
    )


def shard_size(corpus_bytes: int) -> int:
    """Return the bytes of text per shard: 8 MB for corpora up to 128 GB, 128 MB from 32 TB.

    Every shard sends a packet to every bucket, so between these bounds the shard size grows with
    the square root of the corpus size to keep packet size constant. A task needs about 25 times
    its shard size in Python memory.
    """
    return min(
        max(isqrt(corpus_bytes * _BYTES_PER_PACKET), _SMALLEST_SHARD), _LARGEST_SHARD
    )


def _collapse_duplicates(texts: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows to search, each with the `copies` it represents, and their total bytes.

    Identical rows can be collapsed because all but the first produce the same result.
    """
    grouped = texts.groupBy(
        F.xxhash64("doc_id", "text"), (F.length("text") + 8).alias("bytes")
    )
    required = F.expr("bytes * least(count, 2)")
    redundant = F.expr("bytes * greatest(count - 2, 0)")
    stats = (
        grouped.count().agg(F.sum(required), F.sum(redundant), F.max(redundant)).head()
    )
    required_bytes, redundant_bytes, max_redundant_bytes = (stat or 0 for stat in stats)
    if max_redundant_bytes <= shard_bytes:
        return (
            texts.withColumn("copies", F.lit(1).cast("long")),
            required_bytes + redundant_bytes,
        )
    copies_col = F.expr("explode(array_remove(array(1L, count - 1), 0L)) AS copies")
    counts_df = texts.groupBy("doc_id", "text").count()
    return counts_df.select("doc_id", "text", copies_col), required_bytes


class _Shard:
    """One shard's sorted documents, with the hash of the block starting at each word."""

    def __init__(self, rows: pa.Table, block_words: int, router: PacketRouter) -> None:
        rows = _sort_documents(rows)
        self._number = rows["shard"][0].as_py()
        self._block_words = block_words
        self._post = router
        self._doc_ids = rows["doc_id"].fill_null(_LAST_ID).to_numpy()
        self._words = WordSequence(rows["text"].combine_chunks())
        self._blocks = rolling_hashes(self._words.hashes(), block_words)
        # Pack the bucket into the high bits and the key within that bucket into the low bits.
        buckets = _scale_to_range(self._blocks >> 32, router.stations)
        self._keys = buckets << _KEY_BITS | self._blocks & (1 << _KEY_BITS) - 1

    def probes(self) -> pa.Table:
        """Build one probe per distinct block-length n-gram, flagging anchors and repeats."""
        positions = self._words.places_with_room(self._block_words)
        offsets = positions - self._words.starts[self._words.owners[positions]]
        probes = self._keys[positions] << _FLAG_BITS | (
            offsets % self._block_words == 0
        )
        merged = _merge_probes(probes, _CROWD_IN_SHARD)
        return self._post.pack(
            self._number, merged >> 32, probes=merged.astype(np.uint32)
        )

    def extend(self, hits: pa.Table, window_words: int) -> pa.Table:
        """Return the shard's local repeats and the runs that still need a cross-shard check."""
        words = self._words
        runs, buckets = self._stretches(self._flags(hits), window_words)
        repeats = runs.repeats(words, self._block_words, window_words)
        bounds = np.searchsorted(repeats, [runs.starts, runs.starts + runs.windows])
        is_unresolved = bounds[1] - bounds[0] < runs.windows
        starts, windows, pivots = (field[is_unresolved] for field in runs)
        unresolved_runs = self._post.pack(
            self._number,
            buckets[is_unresolved],
            doc_ids=self._doc_ids[words.owners[starts]],
            places=starts.astype(np.uint32),
            pivots=(pivots - starts).astype(np.uint32),
            words=words.quotes(starts, windows + window_words - 1),
        )
        # Route confirmed repeats to the final pass through the shard's own bucket.
        local_repeats = _pack_repeats(
            self._post, self._number, self._number << 32 | repeats
        )
        return pa.concat_tables(
            [unresolved_runs, local_repeats], promote_options="default"
        )

    def _flags(self, hits: pa.Table) -> np.ndarray:
        """Return the global flags of the block at each position, or 0 if it is not a hit."""
        buckets, probes = self._post.unpack(hits, _PROBES)
        hit_keys = buckets.astype(np.uint64) << _KEY_BITS | probes >> _FLAG_BITS
        flags = np.append(probes & (1 << _FLAG_BITS) - 1, 0).astype(np.uint8)
        return flags[
            pc.index_in(self._keys, pa.array(hit_keys)).fill_null(-1).to_numpy()
        ]

    def _stretches(
        self, flags: np.ndarray, window_words: int
    ) -> tuple[WindowRuns, np.ndarray]:
        """Group windows containing a hit into runs by pivot; return the runs and their buckets."""
        max_offset = window_words - self._block_words
        hit_positions = np.append(np.flatnonzero(flags), _LAST_ID)
        positions = self._words.places_with_room(window_words)
        positions = positions[
            hit_positions[np.searchsorted(hit_positions, positions)] - positions
            <= max_offset
        ]

        # Pivot priority: hits first, then other blocks, and hot blocks last.
        is_hot = flags & _IS_CROWDED > 0
        ranks = (
            np.where(is_hot, 2, flags == 0).astype(np.uint64) << 62 | self._blocks >> 2
        )
        pivots = positions
        for offset in range(1, max_offset + 1):
            pivots = np.where(
                ranks[positions + offset] < ranks[pivots], positions + offset, pivots
            )
        is_singleton = is_hot[pivots]
        pivots = np.where(is_singleton, positions, pivots)

        is_run_start = (np.diff(positions, prepend=-2) > 1) | (
            np.diff(pivots, prepend=-1) != 0
        )
        run_starts = np.flatnonzero(is_run_start)
        runs = WindowRuns(
            positions[run_starts],
            np.diff(run_starts, append=len(positions)),
            pivots[run_starts],
        )
        # A window's first and last blocks together cover the whole window.
        boundary_hashes = self._blocks[
            np.stack([pivots, pivots + max_offset * is_singleton], axis=1)[run_starts]
        ]
        return runs, _scale_to_range(
            rolling_hashes(boundary_hashes.ravel(), 2)[::2] >> 32, self._post.stations
        )


def _find_hits(packets: pa.Table, router: PacketRouter) -> pa.Table:
    """Return packets listing each shard's keys that are repeated anchors or hot blocks."""
    senders, probes = router.unpack(packets, _PROBES)
    merged = _merge_probes(probes, _CROWD_OF_SHARDS)
    hit_mask = _IS_ANCHOR | _IS_REPEATED
    hits = merged[(merged & hit_mask == hit_mask) | (merged & _IS_CROWDED > 0)]
    hit_indices = pc.index_in(probes >> _FLAG_BITS, pa.array(hits >> _FLAG_BITS))
    receivers = senders[hit_indices.is_valid().to_numpy(zero_copy_only=False)]
    matched_hits = hits[hit_indices.drop_null().to_numpy()]
    return router.pack(packets["receiver"][0].as_py(), receivers, probes=matched_hits)


def _find_repeats(
    packets: pa.Table, router: PacketRouter, block_words: int, window_words: int
) -> pa.Table:
    """Return packets listing each shard's windows that also occur earlier in the corpus."""
    senders, doc_ids, positions, pivots, passages = router.unpack(packets, _STRETCHES)
    addresses = senders.astype(np.int64) << 32 | positions
    order = np.lexsort([addresses, doc_ids])
    words = WordSequence(pa.array(passages[order], pa.large_binary()))
    starts = words.starts[:-1]
    windows = np.diff(words.starts) - window_words + 1
    runs = WindowRuns(starts, windows, starts + pivots[order])
    repeats = runs.repeats(words, block_words, window_words)
    repeat_addresses = repeats + (addresses[order] - starts)[words.owners[repeats]]
    local_shards, local_starts, local_windows = router.unpack(packets, _REPEATS)
    local_addresses = expand_runs(
        local_shards.astype(np.int64) << 32 | local_starts, local_windows
    )
    return _pack_repeats(
        router,
        packets["receiver"][0].as_py(),
        np.concatenate([repeat_addresses, local_addresses]),
    )


def _pack_repeats(router: PacketRouter, sender: int, addresses: np.ndarray) -> pa.Table:
    """Run-length encode repeated windows into packets. An address is `shard << 32 | position`."""
    starts, windows = find_consecutive_runs(np.sort(addresses))
    runs = {"starts": starts.astype(np.uint32), "windows": windows.astype(np.uint32)}
    return router.pack(sender, starts >> 32, **runs)


def _without_repeats(
    rows: pa.Table, repeats: np.ndarray, window_words: int
) -> pa.Table:
    positions = np.sort(repeats)
    results, start = [], 0
    for text in rows["text"]:
        words = text.as_py().split()
        first, last = np.searchsorted(positions, [start, start + len(words)])
        spans = _maximal_spans(positions[first:last] - start, window_words)
        span_pairs = pairwise([(0, 0), *spans, (len(words), 0)])
        retained_words = [
            word
            for (_, prev_end), (next_start, _) in span_pairs
            for word in words[prev_end:next_start]
        ]
        results.append(
            (
                len(words),
                len(words) - len(retained_words),
                spans,
                b" ".join(retained_words),
            )
        )
        start += len(words)
    types = [pa.int64(), pa.int64(), _SPANS, pa.binary()]
    columns = [pa.array(values, dtype) for values, dtype in zip(zip(*results), types)]
    names = ["doc_id", "n_words", "n_removed", "spans", "text", "copies"]
    return pa.table([rows["doc_id"], *columns, rows["copies"]], names)


def _maximal_spans(starts: np.ndarray, window_words: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into spans. `starts` must be sorted."""
    if not len(starts):
        return []
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > window_words) + 1)
    return [(int(run[0]), int(run[-1]) + window_words) for run in runs]


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([(name, "ascending") for name in ("doc_id", "draw", "text")])


def _merge_probes(probes: np.ndarray, hot_threshold: int) -> np.ndarray:
    """Sort and deduplicate probes by key, ORing their flags and marking repeated and hot keys."""
    probes = np.sort(probes)
    keys = probes >> _FLAG_BITS
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    merged = np.bitwise_or.reduceat(probes, group_starts)
    counts = np.diff(group_starts, append=len(keys))
    merged[counts > 1] |= _IS_REPEATED
    merged[counts > hot_threshold] |= _IS_CROWDED
    return merged


def _scale_to_range(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map uniform 32-bit hashes to uniform integers in `[0, num_buckets)`."""
    return hashes * np.uint64(num_buckets) >> 32
