"""Pack documents into training sequences using best-two-fit bin packing.

The method is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.groups import group_round_robin
from tillbook.llm.tokens import (
    PIECES_SCHEMA,
    Batches,
    make_partition_tokenizer,
    document_texts,
)
from tillbook.sources.scratch import materialise

# Each task assigns sequence ids from its own range.
_TASK_ID_BITS = 32


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` in a sequence of at most `capacity` tokens.

    `pieces` has `doc_id`, `piece` and `length`, as returned by `token_pieces`. Pieces are
    hash-partitioned into pools of about `pool_pieces`, regardless of source or length, and each
    pool is packed by one task. Pools share the corpus's length distribution, so partitioning costs
    little packing efficiency.

    Every row is packed once, including duplicates. Pieces of equal length are ordered by id with
    duplicates last, so a sequence rarely contains the same text twice. Other columns pass through,
    but existing `sequence_id` and `offset` columns are overwritten. A length that is null or
    outside 1 to `capacity` raises an error. Empty input returns no rows.
    """
    columns = F.struct("*").alias("row"), F.spark_partition_id().alias("origin")
    pieces = materialise(
        pieces.drop("sequence_id", "offset").select(*columns), "pieces"
    )
    num_pools = max(1, ceil(pieces.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        first_id = pool["pool"][0].as_py() << _TASK_ID_BITS
        return _pack_pool(pa.Table.from_struct_array(pool["row"]), capacity, first_id)

    schema = StructType(list(pieces.schema["row"].dataType))
    # Salt the hash with the source partition id so that even identical rows spread across pools.
    pool_id = F.pmod(
        F.xxhash64("row.doc_id", "row.piece", "row.length", "origin"), F.lit(num_pools)
    )
    pooled = group_round_robin(
        pieces.select("row", pool_id.cast("int").alias("pool")), "pool", num_pools
    )
    return pooled.applyInArrow(
        pack_pool, schema.add("sequence_id", "long").add("offset", "long")
    )


def pack_documents(
    docs: DataFrame,
    vocab_path: Path,
    end_id: int,
    capacity: int,
    pool_pieces: int = 50_000,
) -> DataFrame:
    """Combine `token_pieces` and `pack_pieces` in one pass to avoid shuffling token ids.

    Each pool is a contiguous slice of one input partition, so packing is only as efficient if the
    documents are not ordered by length, e.g. after `apply_mix`. Edge cases are handled as in those
    two functions.
    """
    tokenize = make_partition_tokenizer(vocab_path, end_id, capacity)

    def tokenize_and_pack(batches: Batches) -> Batches:
        first_id = TaskContext.get().partitionId() << _TASK_ID_BITS
        for pool in _iter_pools(tokenize(batches), pool_pieces):
            yield from _pack_pool(pool, capacity, first_id).to_batches()
            first_id += len(pool)

    return document_texts(docs).mapInArrow(
        tokenize_and_pack, f"{PIECES_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, token `ids` and piece start `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_pools(batches: Batches, pool_pieces: int) -> Iterator[pa.Table]:
    pool = []
    for batch in batches:
        pool.append(batch)
        if sum(map(len, pool)) >= pool_pieces:
            yield pa.Table.from_batches(pool)
            pool = []
    if pool:
        yield pa.Table.from_batches(pool)


def _packing_order(pool: pa.Table) -> np.ndarray:
    """Return row indices sorted by occurrence number and then id, so duplicates come last."""
    keys, counters = pool.select(["doc_id", "piece"]), defaultdict(count)
    occurrences = [next(counters[key]) for key in zip(*keys.to_pydict().values())]
    keys = keys.add_column(0, "copy", [occurrences])
    return pc.sort_indices(
        keys, [(name, "ascending") for name in keys.column_names]
    ).to_numpy()


def _pack_pool(pool: pa.Table, capacity: int, first_id: int) -> pa.Table:
    order = _packing_order(pool)
    lengths = pool["length"].take(order).to_pylist()
    sequence_ids, offsets = np.zeros((2, len(pool)), np.int64)
    for sequence_id, bin_items in enumerate(best_two_fit(lengths, capacity), first_id):
        offset = 0
        for item in bin_items:
            sequence_ids[order[item]], offsets[order[item]] = sequence_id, offset
            offset += lengths[item]
    return pool.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the items of each bin as indices into `lengths`.

    Each bin is filled greedily with the longest item that fits. Its smallest item is then swapped
    for the best-fitting pair of unpacked items, if that leaves less free space.
    """
    unpacked = _UnpackedItemIndex(capacity)
    for item in reversed(range(len(lengths))):
        if not 1 <= (lengths[item] or 0) <= capacity:
            raise ValueError(
                f"a length of {lengths[item]} does not fit a sequence of {capacity}"
            )
        unpacked.put(item, lengths[item])
    while unpacked.longest_within(capacity):
        bin_items, remaining = [], capacity
        while length := unpacked.longest_within(remaining):
            bin_items.append(unpacked.take(length))
            remaining -= length
        smallest = lengths[bin_items[-1]]
        if pair := unpacked.best_pair(above=smallest, within=smallest + remaining):
            replacements = [unpacked.take(length) for length in pair]
            unpacked.put(bin_items.pop(), smallest)
            bin_items += replacements
        yield bin_items


class _UnpackedItemIndex:
    """Unpacked items indexed by length. Two bitsets, one reversed, track the available lengths."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._items: dict[int, list[int]] = defaultdict(list)
        self._present = self._mirrored = 0

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            self._toggle(length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            self._toggle(length)
        return self._items[length].pop()

    def longest_within(self, limit: int) -> int:
        """Return the largest available length up to `limit`, or 0 if there is none."""
        return _highest_bit(self._present, limit)

    def best_pair(self, above: int, within: int) -> tuple[int, int] | None:
        """Return the two lengths with the largest sum in range; ties go to the most balanced."""
        shortest = (self._present & -self._present).bit_length() - 1
        for total in range(within, max(above, 2 * shortest - 1), -1):
            complements = self._present & (self._mirrored >> (self._capacity - total))
            has_equal_pair = len(self._items[total // 2]) > 1
            if shorter := _highest_bit(
                complements, (total if has_equal_pair else total - 1) // 2
            ):
                return total - shorter, shorter
        return None

    def _toggle(self, length: int) -> None:
        self._present ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)


def _highest_bit(bits: int, limit: int) -> int:
    return max((bits & ((2 << limit) - 1)).bit_length() - 1, 0)
