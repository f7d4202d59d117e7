"""Exact top-k search by inner product, using branch-and-bound over vectors in columnar layout.

The method is from de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002).
"""

from collections.abc import Iterator
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from tillbook.llm.vectors import (
    count_and_width,
    rebatch,
    search_top_k_in_passes,
    to_matrix,
    usable_vectors,
)
from tillbook.sources.scratch import materialise

# Doubles represent every integer below this exactly, and have no fractional part at or above it.
_EXACT_DOUBLE_LIMIT = 2.0**52
# Relative margin on the floating-point bounds, so rounding errors never prune a valid candidate.
_TOLERANCE = 1e-9
# The top `_SHORTLIST_FACTOR * k` candidates are scored in full to tighten the pruning threshold.
_SHORTLIST_FACTOR = 4
_LONG = range(-(2**63), 2**63)


def quantise(df: DataFrame, scale: float) -> DataFrame:
    """Return the valid vectors with each component x quantised to floor(scale * x).

    Components remain doubles to avoid integer overflow.
    """

    def quantise_component(x: Column) -> Column:
        return F.when(
            F.abs(x * scale) < _EXACT_DOUBLE_LIMIT, F.floor(x * scale)
        ).otherwise(x * scale)

    return usable_vectors(df, "double").withColumn(
        "embedding", F.transform("embedding", quantise_component)
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_dimensions: int = 16,
    pass_queries: int = 16_384,
    block_candidates: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer-valued `embedding`. Candidates are materialised once
    in columnar blocks and never reshuffled. Each pass scans them for about `pass_queries` queries,
    using each query's k-th best score so far to prune the next block. Ties go to the smaller id,
    and a query never matches its own id.

    Rows with a null id, vector or component are dropped, and ids are deduplicated.
    Shorter vectors are zero-padded. Other columns are ignored, and the result is empty if either
    input is empty. Components may have any magnitude; an error is raised only if a score in the
    result overflows 64 bits.
    """
    queries, candidates = (
        materialise(_whole(df), "vectors") for df in (queries, candidates)
    )
    _, width = count_and_width(candidates)

    def to_columnar_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, block_candidates):
            columns = (
                block["vec_id"].to_numpy(),
                to_matrix(block["embedding"], width).T.ravel(),
            )
            arrays = [
                pa.ListArray.from_arrays([0, len(values)], values) for values in columns
            ]
            yield pa.record_batch(arrays, ["ids", "dimensions"])

    def search(query_table: pa.Table, batches: Iterator[pa.RecordBatch]) -> pa.Table:
        query_ids = query_table["vec_id"].to_pylist()
        vectors = to_matrix(query_table["embedding"], width)
        hits_by_query = [[] for _ in query_ids]
        for ids, dimensions in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            ids = ids.values.to_numpy()
            dimensions = dimensions.values.to_numpy()
            store = ColumnarVectorStore(
                dimensions.reshape(width, len(ids)), block_dimensions
            )
            for query_id, vector, hits in zip(query_ids, vectors, hits_by_query):
                threshold = -hits[-1][0] if len(hits) == k else -np.inf
                indices, scores = store.contenders(
                    vector, np.flatnonzero(ids == query_id), k, threshold
                )
                top = np.argsort(ids[indices])
                top = top[np.argsort(-scores[top], kind="stable")[:k]]
                hits[:] = sorted(
                    [*hits, *zip((-scores[top]).tolist(), ids[indices[top]].tolist())]
                )[:k]
        results = [
            (
                query_id,
                vec_id,
                -neg_score if -neg_score in _LONG else None,
                -neg_score >= _LONG.stop,
            )
            for query_id, hits in zip(query_ids, hits_by_query)
            for neg_score, vec_id in hits
        ]
        int_fields = dict.fromkeys(["query_id", "vec_id", "score"], pa.int64())
        return pa.Table.from_struct_array(
            pa.array(results, pa.struct(int_fields | {"is_huge": "bool"}))
        )

    vector_type = candidates.schema["embedding"].dataType.simpleString()
    blocks = candidates.mapInArrow(
        to_columnar_blocks, f"ids array<long>, dimensions {vector_type}"
    )
    blocks = materialise(blocks, "blocks")
    schema = "query_id long, vec_id long, score long, is_huge boolean"
    sort_order = [F.desc("is_huge"), F.desc_nulls_last("score")]
    results = search_top_k_in_passes(
        queries, blocks, search, schema, k, pass_queries, sort_order
    )
    checked_score = F.coalesce(
        "score", F.raise_error("an inner product to return does not fit 64 bits")
    )
    return results.withColumn("score", checked_score)


class ColumnarVectorStore:
    """Vectors in dimension-major layout: one row per dimension and one column per candidate."""

    def __init__(self, dimensions: np.ndarray, block_dimensions: int) -> None:
        self._whole = dimensions
        self._dimensions = np.ascontiguousarray(dimensions, np.float64)
        self._starts = range(0, len(dimensions), block_dimensions)
        self._remaining = self._remaining_mass(self._dimensions)
        self._lengths = np.linalg.norm(self._dimensions, axis=0)

    def contenders(
        self,
        query: np.ndarray,
        excluded: np.ndarray,
        k: int,
        threshold: float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of the candidates that survive top-`k` pruning.

        After each block of dimensions, a partial score can grow by at most the product of the
        candidate's and the query's remaining norms. Candidates whose upper bound is below the k-th
        best known score, initially `threshold`, are pruned.
        """
        float_query = query.astype(np.float64)
        k = k + len(excluded)
        threshold = min(threshold, _LONG.stop)
        query_norms = self._remaining_mass(float_query)
        remaining_dims = self._dimensions
        indices = np.arange(self._dimensions.shape[1])
        scores = np.zeros(len(indices))
        margins = _TOLERANCE * np.linalg.norm(float_query) * self._lengths
        for block, start in enumerate(self._starts):
            end = start + self._starts.step
            scores += float_query[start:end] @ remaining_dims[: self._starts.step]
            remaining_dims = remaining_dims[self._starts.step :]
            if len(indices) > k:
                top = np.argpartition(
                    scores, -min(_SHORTLIST_FACTOR * k, len(indices))
                )[-_SHORTLIST_FACTOR * k :]
                lower_bounds = (
                    scores[top]
                    + float_query[end:] @ remaining_dims[:, top]
                    - margins[top]
                )
                threshold = max(threshold, -np.sort(-lower_bounds)[k - 1])
            upper_bounds = (
                scores + query_norms[block] * self._remaining[block, indices] + margins
            )
            retained = np.flatnonzero(~(upper_bounds < threshold))
            # Compaction copies the remaining dimensions, so it only pays off if most candidates
            # are pruned.
            if 2 * len(retained) < len(indices) or not len(remaining_dims):
                indices = indices[retained]
                scores = scores[retained]
                margins = margins[retained]
                remaining_dims = remaining_dims[:, retained]
        is_eligible = ~np.isin(indices, excluded)
        return indices[is_eligible], self._exact_scores(
            query, indices[is_eligible], scores[is_eligible]
        )

    def _exact_scores(
        self, query: np.ndarray, indices: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Convert scores to integers, recomputing any that may have lost precision as doubles."""
        is_exact = (
            self._lengths[indices] * np.linalg.norm(query.astype(np.float64))
            < _EXACT_DOUBLE_LIMIT
        )
        scores = np.where(is_exact, scores, 0).astype(np.int64)
        scores = scores if is_exact.all() else scores.astype(object)
        for i in np.flatnonzero(~is_exact):
            scores[i] = sum(
                map(mul, map(int, query), map(int, self._whole[:, indices[i]]))
            )
        return scores

    def _remaining_mass(self, dimensions: np.ndarray) -> np.ndarray:
        """Return the Euclidean norm of the dimensions remaining after each block."""
        tails = (dimensions[start + self._starts.step :] for start in self._starts)
        return np.array([np.linalg.norm(tail, axis=0) for tail in tails])


def _whole(df: DataFrame) -> DataFrame:
    is_fractional = isinstance(
        df.schema["embedding"].dataType.elementType, FractionalType
    )
    return usable_vectors(df, "double" if is_fractional else "long")
