"""Apply selections computed on a narrow projection back to the full document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = ["digest", "doc_id"]


def repeat_rows(docs: DataFrame, digest: Column, copy_counts: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, the number of times given in `copy_counts`.

    `copy_counts` has one row per (`doc_id`, `digest`) and a `copies` column. The `digest` argument
    is the expression over `docs` that produced its digests. Rows with the same id and digest,
    including null ids, count as one document. Texts are shuffled once, after map-side deduplication.
    """
    rows = docs.select(*_key(digest), F.struct("*").alias("row")).dropDuplicates(_KEY)
    counts = copy_counts.filter("copies > 0").select(*_key(F.col("digest")), "copies")
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return rows.join(counts, _KEY).select("row", copy_number).select("row.*")


def _key(digest: Column) -> list[Column]:
    """Build non-null join key columns so the join can reuse the deduplication's partitioning."""
    return [
        F.xxhash64(digest, F.isnull("doc_id")).alias("digest"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
    ]
