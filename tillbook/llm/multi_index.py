"""Approximate maximum inner product search using an inverted multi-index.

The two halves of a vector are quantised separately, and the pair of centroids is its *cell*. A
query probes cells in order of the summed distance of its halves, here the negated inner product,
until it has enough candidates, which are then reranked exactly. See Babenko and Lempitsky, "The
Inverted Multi-Index" (2012).

The distance at which the traversal stops, the query's *radius*, identifies all probed cells.
Only that number is sent along with each query, and index entries are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.groups import task_count
from tillbook.llm.learning import k_means, bottom_k_sample, nearest_centroids
from tillbook.llm.vectors import (
    count_and_width,
    search_top_k_in_passes,
    to_matrix,
    usable_vectors,
)
from tillbook.sources.scratch import materialise

# Side length, in centroids, of the square blocks of cells that the heap traverses.
_STRIDE = 32
_QUERIES_PER_TASK = 256
_ENTRY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8_192
# Rounding in matrix products varies by position, but stays far below this relative tolerance.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    def vectors(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return to_matrix(embeddings, self.first.shape[1] + self.second.shape[1]).astype(
            np.float64
        )

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, [self.first.shape[1]], axis=-1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.halves(vectors)
        rows = nearest_centroids(first, self.first)
        columns = nearest_centroids(second, self.second)
        return rows * len(self.second) + columns

    def half_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = self.halves(query)
        return -(self.first @ first), -(self.second @ second)

    def traverse(
        self, query: np.ndarray, stride: int = _STRIDE
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all cells and their distances, in blocks of `stride` by `stride` centroids.

        Each block starts with its nearest cell, and blocks are ordered by that cell's distance.
        The heap holds the next block of each row that has been started.
        """
        first, second = self.half_distances(query)
        rows = np.argsort(first)
        columns = np.argsort(second)
        first, second = first[rows], second[columns]
        heap = [(first[0] + second[0], 0, 0)]
        while heap:
            _, row, column = heappop(heap)
            row_slice = slice(row, row + stride)
            col_slice = slice(column, column + stride)
            cells = np.add.outer(rows[row_slice] * len(columns), columns[col_slice])
            yield cells.ravel(), np.add.outer(
                first[row_slice], second[col_slice]
            ).ravel()
            if col_slice.stop < len(columns):
                heappush(
                    heap, (first[row] + second[col_slice.stop], row, col_slice.stop)
                )
            if column == 0 and row_slice.stop < len(rows):
                heappush(heap, (first[row_slice.stop] + second[0], row_slice.stop, 0))

    def radius(self, query: np.ndarray, cell_sizes: np.ndarray, depth: int) -> float:
        """Return the smallest radius covering `depth` entries, or infinity if there are too few."""
        probed, candidate_count, bound = [], 0, inf

        def compute_radius() -> float:
            distances, sizes = map(np.concatenate, zip(*probed))
            order = np.argsort(distances)
            return distances[order[np.searchsorted(np.cumsum(sizes[order]), depth)]]

        for cells, distances in self.traverse(query):
            if distances[0] > bound:
                break
            non_empty = np.flatnonzero(sizes := cell_sizes[cells])
            probed.append((distances[non_empty], sizes[non_empty]))
            candidate_count += sizes.sum()
            if bound == inf and candidate_count >= depth:
                bound = compute_radius()
        return compute_radius() if candidate_count >= depth else inf


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. `entries` holds each row's `vec_id`, `embedding` and `cell`."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame


def build_index(
    df: DataFrame, sample_rows: int = 16_384, max_centroids: int = 1_024
) -> MultiIndex:
    """Index every `vec_id` and `embedding`, fitting centroids on at most `sample_rows` rows.

    Each half gets about 2 * sqrt(row count) centroids, capped at `max_centroids`. This limits the
    cell size table sent to tasks to `max_centroids` squared. Past the cap, cells grow larger but
    no entries are lost; increase it together with `sample_rows`.

    Rows with a null id or a null, zero or non-finite vector are dropped, and ids are deduplicated.
    Shorter vectors are zero-padded. Other columns are ignored.
    """
    vectors = materialise(_filter_searchable_vectors(df), "vectors")
    count, width = count_and_width(vectors)
    sample = to_matrix(
        _sample_vectors(vectors, count, sample_rows).toArrow()["embedding"], width
    )
    halves = np.array_split(sample if count else np.zeros((1, 2)), 2, axis=1)
    num_centroids = min(ceil(2 * sqrt(count + 1)), max_centroids)
    codebooks = Codebooks(*(k_means(half, num_centroids) for half in halves))

    @F.arrow_udf("long")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(codebooks.vectors(embeddings)))

    assigned = vectors.withColumn("cell", assign_cells("embedding"))
    entries = materialise(
        assigned.sortWithinPartitions("cell", "embedding", "vec_id"), "entries"
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(codebooks, cell_sizes, entries)


def estimate_depth_for_recall(
    index: MultiIndex, queries: DataFrame, k: int, recall: float, sample_rows: int = 256
) -> int:
    """Estimate how many candidates a query must scan to reach the target `recall` at `k`.

    The ground truth comes from an exhaustive search for at most `sample_rows` queries.
    """
    codebooks = index.codebooks
    sizes = index.cell_sizes
    queries = _filter_searchable_vectors(queries)
    sample = _sample_vectors(queries, queries.count(), sample_rows).withColumn(
        "radius", F.lit(inf)
    )
    sample = materialise(sample, "sampled-queries")

    def compute_depths(nearest: pa.Table) -> pa.Table:
        distances = np.add.outer(
            *codebooks.half_distances(codebooks.vectors(nearest["embedding"])[0])
        )
        non_empty = np.flatnonzero(sizes)
        cells = nearest["cell"].to_numpy()
        is_nearer = distances.ravel()[non_empty] < distances.ravel()[cells, None]
        return pa.table(
            {
                "depth": np.array(
                    [sizes[non_empty[mask]].sum() + 1 for mask in is_nearer]
                )
            }
        )

    # At most `k` rows per sampled query are broadcast and collected.
    query_vectors = sample.selectExpr("vec_id AS query_id", "embedding")
    ground_truth = _search_within_radius(index, sample, k, sample_rows).join(
        query_vectors, "query_id"
    )
    neighbours = index.entries.drop("embedding").join(
        F.broadcast(ground_truth), "vec_id"
    )
    depths = (
        neighbours.groupBy("query_id")
        .applyInArrow(compute_depths, "depth long")
        .toArrow()["depth"]
    )
    return int(np.quantile(depths.to_pylist() or [1], recall, method="higher"))


def search(
    index: MultiIndex, queries: DataFrame, k: int, depth: int, pass_queries: int = 8_192
) -> DataFrame:
    """Find each query's top `k` matches, probing the nearest cells for at least `depth` entries.

    Returns `query_id`, `rank`, `vec_id` and `score`, the inner product in double precision. Ties
    go to the smaller id, and a query never matches its own id. A query gets `k` rows if there are
    that many candidates. Queries are cleaned as in `build_index`, and each pass over the entries
    handles about `pass_queries` of them.
    """
    codebooks = index.codebooks
    sizes = index.cell_sizes

    @F.arrow_udf("double")
    def compute_radii(embeddings: pa.Array) -> pa.Array:
        vectors = codebooks.vectors(embeddings)
        return pa.array(
            [codebooks.radius(query, sizes, max(depth, k + 1)) for query in vectors],
            "float64",
        )

    queries = materialise(_filter_searchable_vectors(queries), "queries")
    num_tasks = task_count(
        queries.sparkSession, ceil(queries.count() / _QUERIES_PER_TASK)
    )
    routed = queries.repartition(num_tasks, "vec_id").withColumn(
        "radius", compute_radii("embedding")
    )
    return _search_within_radius(
        index, materialise(routed, "routed-queries"), k, pass_queries
    )


def _search_within_radius(
    index: MultiIndex, queries: DataFrame, k: int, pass_queries: int
) -> DataFrame:
    """Find each query's top `k` entries in the cells within its `radius`."""
    codebooks = index.codebooks

    def rerank(query_batch: pa.Table, batches: Iterator[pa.RecordBatch]) -> pa.Table:
        top_k = _TopKBuffer(
            query_batch["vec_id"].to_numpy(),
            codebooks.vectors(query_batch["embedding"]),
            k,
        )
        first, second = codebooks.halves(top_k.queries)
        norm_bound = sum(
            np.linalg.norm(half, axis=1).max()
            for half in (codebooks.first, codebooks.second)
        )
        radii = query_batch["radius"].to_numpy() + norm_bound * top_k.slack
        best_second = np.array([(codebooks.second @ half).max() for half in second])
        for row, columns, ids, vectors in _iter_entry_batches(codebooks, batches, k):
            margins = radii + first @ codebooks.first[row]
            query_idx = np.flatnonzero(margins + best_second >= 0)
            distinct, inverse = np.unique(columns, return_inverse=True)
            is_probed = (
                second[query_idx] @ codebooks.second[distinct].T
                >= -margins[query_idx, None]
            )
            has_candidates = is_probed.any(axis=1)
            top_k.offer(
                query_idx[has_candidates],
                ids,
                vectors,
                is_probed[has_candidates][:, inverse],
            )
        return top_k.table()

    schema = "query_id long, vec_id long, score double"
    return search_top_k_in_passes(
        queries, index.entries, rerank, schema, k, pass_queries, [F.desc("score")]
    )


def _iter_entry_batches(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[tuple]:
    """Yield small batches of entries as (shared first centroid, second centroids, ids, vectors).

    Among duplicate vectors, only the `k + 1` smallest ids can appear in any query's top `k`.
    """
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = codebooks.vectors(batch["embedding"])
        is_duplicate = (vectors[1:] == vectors[:-1]).all(axis=1) & (ids[1:] > ids[:-1])
        rows, columns = np.divmod(batch["cell"].to_numpy(), len(codebooks.second))
        candidate_idx = np.flatnonzero(
            _positions_in_runs(is_duplicate)[: len(ids)] <= k
        )
        is_start = (
            _positions_in_runs(np.diff(rows[candidate_idx]) == 0) % _ENTRY_BATCH_SIZE
            == 0
        )
        for run in filter(len, np.split(candidate_idx, np.flatnonzero(is_start))):
            yield rows[run[0]], columns[run], ids[run], vectors[run]


class _TopKBuffer:
    """Tracks the running top `k` entries for each query in a batch."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.queries = queries
        self.slack = _TOLERANCE * np.linalg.norm(queries, axis=1)
        self._query_ids = query_ids
        self._k = k
        self._floors = np.full(len(queries), -inf)
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._waiting = 0

    def offer(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        is_probed: np.ndarray,
    ) -> None:
        """Score and buffer the entries for the queries in `query_idx` that probe them.

        Scores that reach a query's k-th best, allowing for rounding, are recomputed by summing in
        component order, so that identical vectors tie exactly.
        """
        tolerance = self.slack[query_idx] * np.linalg.norm(vectors, axis=1).max()
        is_close = (
            self.queries[query_idx] @ vectors.T
            >= (self._floors[query_idx] - tolerance)[:, None]
        )
        pairs = np.argwhere(
            is_probed & is_close & (self._query_ids[query_idx, None] != ids)
        )
        for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            query_rows, entry_rows = pairs[start : start + _PAIR_BATCH_SIZE].T
            scores = sum((self.queries[query_idx[query_rows]] * vectors[entry_rows]).T)
            self._found.append((query_idx[query_rows], ids[entry_rows], scores))
        self._waiting += len(pairs)
        if self._waiting > self._k * len(self.queries):
            self._keep_best()

    def table(self) -> pa.Table:
        self._keep_best()
        [(query_idx, ids, scores)] = self._found
        return pa.table(
            {"query_id": self._query_ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _keep_best(self) -> None:
        query_idx, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -scores, query_idx))
        ranks = _positions_in_runs(np.diff(query_idx[order]) == 0)[: len(order)]
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._floors[query_idx[kth]] = scores[kth]
        self._found, self._waiting = [(query_idx[top_k], ids[top_k], scores[top_k])], 0


def _positions_in_runs(continues_run: np.ndarray) -> np.ndarray:
    """Return each item's index within its run. `continues_run` omits the first item."""
    positions = np.arange(len(continues_run) + 1)
    return positions - np.maximum.accumulate(
        np.where(np.append(False, continues_run), 0, positions)
    )


def _filter_searchable_vectors(df: DataFrame) -> DataFrame:
    return usable_vectors(df.filter(F.exists("embedding", lambda x: x != 0)), "double")


def _sample_vectors(vectors: DataFrame, count: int, limit: int) -> DataFrame:
    return bottom_k_sample(vectors, F.xxhash64("vec_id"), count, limit)
