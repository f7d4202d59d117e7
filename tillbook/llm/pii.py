"""Pseudonymise PII with keyed surrogates that are consistent across the corpus.

All mentions are extracted first, then each distinct entity is assigned a surrogate derived from
the key, retrying on collision. The result is a list of edits per text, containing offsets and
surrogates but no original values. A fixed-size filter selects the texts that may have edits. Only
those are joined and passed to the Python UDF; the rest skip both the shuffle and the UDF.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillbook.llm.bit_filter import BitFilter
from tillbook.llm.census import find_corpus_mentions, text_digest
from tillbook.llm.entities import Mention, remove_overlaps
from tillbook.llm.surrogates import STRICT_ATTEMPTS, match_mention_format, surrogate
from tillbook.llm.texts import decoded
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialise, scratch_path, scratch_scope

_EDIT_FIELDS = ("start", "end", "kind", "surrogate")
_REWRITE_SCHEMA = (
    "struct<text: binary, spans: array<struct<kind: string, start: long, end: long>>>"
)


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    spans_column: str | None = None,
    strict_attempts: int = STRICT_ATTEMPTS,
    max_attempts: int = 64,
) -> DataFrame:
    """Replace each mention that `find_corpus_mentions` detects in `docs` with a surrogate.

    An entity maps to the same surrogate everywhere, regardless of spacing or case, and a full name
    detected in one text is replaced in all texts. Surrogates are unique per entity and never equal
    a value detected in the corpus. If `spans_column` is given, that column lists each surrogate's
    kind and character offsets in the rewritten `text`.

    Each format has a finite value space. If an entity's first `strict_attempts` candidates all
    collide, it gets a longer surrogate of the same kind. If `max_attempts` is exhausted, the job
    fails rather than leave a value unreplaced or reuse a surrogate.

    Null texts and texts without mentions are unchanged, and long texts are never truncated. Returns
    one row per input row with all other columns preserved; empty input gives empty output.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    spark = docs.sparkSession
    spark_type = DataType.fromDDL(_REWRITE_SCHEMA)
    arrow_type = to_arrow_type(spark_type)
    edits_path = scratch_path(spark, "edits")
    # Scratch tables containing raw PII and its surrogate mapping are deleted when this block exits.
    with scratch_scope(spark):
        mentions = materialise(find_corpus_mentions(docs), "mentions")
        entities = materialise(mentions.select("kind", "value").distinct(), "entities")
        mapping = resolve_collisions(entities, key, strict_attempts, max_attempts)
        mapping = materialise(_infer_unknown_genders(mapping), "surrogates")
        edit = F.struct("precedence", *_EDIT_FIELDS)
        edits = lookup(mentions, mapping, ["kind", "value"], "inner")
        edits = edits.groupBy("digest").agg(
            F.sort_array(F.collect_list(edit)).alias("edits")
        )
        edits.write.parquet(edits_path)

    @F.arrow_udf(spark_type)
    def rewrite(texts: pa.Array, edits: pa.Array) -> pa.Array:
        rows = zip(texts, edits.to_pylist())
        return pa.array(
            [_apply_edits(text.as_py(), row_edits) for text, row_edits in rows],
            arrow_type,
        )

    edits = spark.read.schema(edits.schema).parquet(edits_path)
    may_have_edits = BitFilter.of(edits.select("digest")).condition(
        spark, F.col("digest")
    )
    rows = docs.select(F.struct("*").alias("row"), text_digest())
    no_change = F.struct(F.lit(None), F.array()).cast(spark_type)
    rows = (
        lookup(rows.where(may_have_edits), edits, "digest")
        .select("row", rewrite(F.col("row.text").cast("binary"), "edits").alias("new"))
        .union(rows.where(~may_have_edits).select("row", no_change))
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.col("new.text").cast("string"), "row.text")
    )
    row = row.withField(spans_column, F.col("new.spans")) if spans_column else row
    return rows.select(row.alias("row")).select("row.*")


def resolve_collisions(
    entities: DataFrame,
    key: bytes,
    strict_attempts: int = STRICT_ATTEMPTS,
    max_attempts: int = 64,
) -> DataFrame:
    """Assign each distinct (`kind`, `value`) its first non-colliding `surrogate` candidate.

    If several entities generate the same unused surrogate in one attempt, the smallest value wins.
    Uniqueness spans all kinds, so one person's given name never becomes another's family name.
    """
    reserved = entities.select(F.col("value").alias("surrogate"))
    pending, resolved = entities, None
    for attempt in range(max_attempts):
        make_candidate = partial(
            surrogate, key, attempt=attempt, strict_attempts=strict_attempts
        )
        assigned = (
            pending.withColumn("surrogate", _apply_entity_udf(make_candidate))
            .join(reserved, "surrogate", "left_anti")
            .groupBy("surrogate")
            .agg(F.min(F.struct("value", "kind")).alias("entity"))
            .select("entity.*", "surrogate")
        )
        assigned = materialise(assigned, "surrogates")
        resolved = assigned if resolved is None else resolved.union(assigned)
        reserved = reserved.union(assigned.select("surrogate"))
        pending = materialise(
            pending.join(assigned, ["kind", "value"], "left_anti"), "entities"
        )
        if pending.isEmpty():
            return resolved
    raise ValueError(
        f"some entities found no free surrogate in {max_attempts} attempts"
    )


def _infer_unknown_genders(mapping: DataFrame) -> DataFrame:
    """Reuse the gendered surrogate for an ungendered given name seen with exactly one gender."""
    gendered = (
        mapping.where("kind IN ('female_name', 'male_name')")
        .groupBy("value")
        .agg(F.min("surrogate").alias("known"), F.count("*").alias("genders"))
        .where("genders = 1")
        .selectExpr("'given_name' AS kind", "value", "known")
    )
    return mapping.join(gendered, ["kind", "value"], "left").select(
        "kind", "value", F.coalesce("known", "surrogate").alias("surrogate")
    )


def _apply_entity_udf(func: Callable[[str, str], str]) -> Column:
    def map_batch(kinds: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(map(func, kinds.to_pylist(), values.to_pylist()), pa.string())

    return F.arrow_udf(map_batch, "string").asNondeterministic()("kind", "value")


def _apply_edits(original: bytes | None, edits: list[dict] | None) -> tuple:
    """Return the rewritten text (None if no edits apply) and the spans of its surrogates."""
    text = decoded(original or b"")
    parts = []
    spans = []
    cursor = 0
    output_length = 0
    candidates = (Mention(*map(edit.get, _EDIT_FIELDS)) for edit in edits or ())
    for start, end, kind, replacement in remove_overlaps(candidates, len(text)):
        parts += [
            text[cursor:start],
            match_mention_format(text[start:end], kind, replacement),
        ]
        output_length += len(parts[-2]) + len(parts[-1])
        spans.append((kind, output_length - len(parts[-1]), output_length))
        cursor = end
    return "".join([*parts, text[cursor:]]).encode() if spans else None, spans
