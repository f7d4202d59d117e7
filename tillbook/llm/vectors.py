"""Shared vector search utilities: validation, matrix conversion and multi-pass top-k search."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import materialise, scratch_path


def usable_vectors(df: DataFrame, component_type: str) -> DataFrame:
    """Select `vec_id` and `embedding` where both are non-null and all components are finite.

    Deduplicates by id, keeping the lexicographically smallest valid vector.
    """
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{component_type}>"),
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return (
        vectors.filter(F.isnotnull("vec_id") & is_finite)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).head()
    return count, width or 0


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded or truncated to `width`."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(width, lengths.max(initial=0))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of `batch_size` rows. The last may be smaller."""
    buffer = None
    for table in map(pa.table, batches):
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer


def search_top_k_in_passes(
    queries: DataFrame,
    corpus: DataFrame,
    search: Callable[[pa.Table, Iterator[pa.RecordBatch]], pa.Table],
    schema: str,
    k: int,
    queries_per_pass: int,
    order_by: list[Column],
) -> DataFrame:
    """Return the top `k` matches per materialised query as `query_id`, `rank`, `vec_id`, `score`.

    Matches are ranked by `order_by`, then by id. Queries are hash-partitioned into blocks of about
    `queries_per_pass` and broadcast one block at a time. `search` takes a block and one partition
    of `corpus`, which is never shuffled, and returns each query's best matches in that partition.
    The task count is capped at the number of shuffle partitions, so shuffle size grows only with
    the number of queries.
    """
    spark = queries.sparkSession
    num_passes = max(1, ceil(queries.count() / queries_per_pass))
    queries = queries.withColumn(
        "turn", F.pmod(F.xxhash64("vec_id"), F.lit(num_passes))
    )
    if num_passes > 1:
        queries = materialise(queries.sort("turn"), "query-blocks")
    corpus, output_dir = corpus.coalesce(get_shuffle_partitions(spark)), scratch_path(
        spark, "matches"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(*order_by, "vec_id")
    )

    def run_pass(pass_id: int) -> None:
        block = spark.sparkContext.broadcast(
            queries.filter(F.col("turn") == pass_id).toArrow()
        )
        candidates = corpus.mapInArrow(
            lambda batches: iter(search(block.value, batches).to_batches()), schema
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        ranked.filter(F.col("rank") <= k).write.parquet(f"{output_dir}/turn={pass_id}")
        block.destroy()

    for pass_id in range(num_passes):
        run_pass(pass_id)
    return spark.read.parquet(output_dir).drop("turn")
