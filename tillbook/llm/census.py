"""Identify person names and locate their mentions using corpus-wide statistics.

The first pass extracts candidates from each document. The second scans for all spelling variants
of the candidate full names, and counts the documents in which their words appear in lowercase and
capitalized. A term is *common* if its lowercase document frequency is the higher of the two. The
remaining steps only join these small intermediate results.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillbook.llm.bit_filter import BitFilter
from tillbook.llm.people import (
    CANDIDATE_MENTIONS_SCHEMA,
    NAME_OCCURRENCES_SCHEMA,
    Evidence,
    TermScanner,
    extract_candidates,
)
from tillbook.llm.texts import chunks, decoded, apply_text_udf, utf8
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialise

_RESCAN_SCHEMA = f"digest long, claims {CANDIDATE_MENTIONS_SCHEMA}, term long, lower long, capital long"
# Process texts in chunks that fit in the CPU cache.
_CHUNK_BYTES = 128 << 10


def text_digest() -> Column:
    return F.xxhash64("text").alias("digest")


def find_corpus_mentions(docs_df: DataFrame, filter_bits: int = 1 << 28) -> DataFrame:
    """Return mentions by text `digest`, with `precedence`, `start`, `end`, `kind` and `value`.

    Mentions may overlap. Tasks select the terms to emit with a Bloom filter of at most
    `filter_bits` bits. False positives add intermediate rows but do not affect the result.
    """
    extraction_col = apply_text_udf(
        lambda texts: [extract_candidates(decoded(text)) for text in texts],
        f"struct<claims: {CANDIDATE_MENTIONS_SCHEMA}, sightings: {NAME_OCCURRENCES_SCHEMA}>",
        F.col("text"),
    )
    extracted_df = docs_df.select(text_digest(), extraction_col.alias("found")).select(
        "digest", "found.*"
    )
    extracted_df = materialise(extracted_df.where("size(claims) > 0"), "surveyed")
    names_df = materialise(
        _aggregate_candidate_names(extracted_df.select(F.inline("sightings"))),
        "possible-names",
    )
    mentions_df = extracted_df.select("digest", F.inline("claims"))
    term_filter = BitFilter.of(
        names_df.selectExpr("explode(array(name, given, family))"), filter_bits
    )
    if term_filter.words.any():
        rescan_df = _rescan_corpus(docs_df, term_filter)
        mentions_df = mentions_df.union(rescan_df.select("digest", F.inline("claims")))
        mentions_df = _resolve_candidate_mentions(
            mentions_df,
            materialise(_classify_names(names_df, rescan_df), "judged-names"),
        )
    else:
        mentions_df = mentions_df.where("name IS NULL")
    return mentions_df.drop("name", "unless_common").distinct()


def _aggregate_candidate_names(occurrences_df: DataFrame) -> DataFrame:
    evidence = F.col("evidence")
    return occurrences_df.groupBy("name", "given", "family").agg(
        F.max(evidence).alias("evidence"),
        (2 * F.count_if(evidence == Evidence.THING) >= F.count("*")).alias("is_thing"),
        F.bool_or(~F.col("opens_sentence")).alias("within_sentence"),
        F.min("gender").alias("gender"),
    )


def _rescan_corpus(docs_df: DataFrame, term_filter: BitFilter) -> DataFrame:
    """Return rows of candidate mentions (`claims`) and rows of `term` document counts by case."""
    filter_broadcast = docs_df.sparkSession.sparkContext.broadcast(term_filter.words)
    schema = to_arrow_schema(DataType.fromDDL(_RESCAN_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = TermScanner(BitFilter(filter_broadcast.value))
        for batch in batches:
            digests = iter(batch["digest"].to_pylist())
            rows = []
            term_hashes = []
            for texts in chunks(batch["text"], _CHUNK_BYTES):
                mentions_by_doc, chunk_hashes = scanner.read(list(map(decoded, texts)))
                chunk_digests = list(islice(digests, len(texts)))
                rows += [
                    {"digest": chunk_digests[i], "claims": mentions}
                    for i, mentions in mentions_by_doc.items()
                ]
                term_hashes.append(chunk_hashes)
            yield pa.RecordBatch.from_pylist(rows, schema)
            signed_hashes, counts = np.unique(
                np.concatenate(term_hashes), return_counts=True
            )
            null_columns = [
                pa.nulls(len(signed_hashes), dtype) for dtype in schema.types[:2]
            ]
            term_columns = [
                signed_hashes ^ signed_hashes >> 63,
                counts * (signed_hashes < 0),
                counts * (signed_hashes >= 0),
            ]
            yield pa.record_batch(null_columns + term_columns, schema)

    texts_df = docs_df.select(text_digest(), utf8(F.col("text")).alias("text"))
    rescan_df = materialise(
        texts_df.mapInArrow(scan_partition, _RESCAN_SCHEMA), "readings"
    )
    filter_broadcast.destroy()
    return rescan_df


def _classify_names(names_df: DataFrame, rescan_df: DataFrame) -> DataFrame:
    """Add `is_person`, plus `common_*` flags for the full, given and family names.

    A name without `CERTAIN` evidence needs two of four signals: its given name is not common, its
    family name is not common, its context suggests a person, and a confirmed person has the same
    given name.
    """
    term_counts_df = (
        rescan_df.where("term IS NOT NULL").groupBy("term").sum("lower", "capital")
    )
    term_counts_df = materialise(
        term_counts_df.toDF("term", "lower", "capital"), "term-uses"
    )
    attested_df = (
        names_df.where(F.col("evidence") == Evidence.CERTAIN).select("given").distinct()
    )
    classified_df = lookup(
        names_df, attested_df.withColumn("is_attested", F.lit(True)), "given"
    )
    for key in ("name", "given", "family"):
        key_counts_df = term_counts_df.toDF(key, f"lower_{key}", f"capital_{key}")
        classified_df = lookup(
            classified_df, key_counts_df, key, sample_from=names_df
        ).fillna(0, key_counts_df.columns[1:])
        # Lowercase occurrences of the full name do not count towards making its words common.
        lowercase_count_sql = (
            "lower_name" if key == "name" else f"lower_{key} - lower_name"
        )
        classified_df = classified_df.withColumn(
            f"common_{key}", F.expr(f"{lowercase_count_sql} > capital_{key}")
        )
    signal_count_sql = f"""int(NOT common_given) + int(NOT common_family) + int(evidence = {Evidence.CONTEXT})
        + int(is_attested IS TRUE AND evidence > {Evidence.ODD_FORM})"""
    is_person_sql = f"""evidence = {Evidence.CERTAIN} OR {signal_count_sql} >= 2
        AND NOT is_thing AND NOT common_name AND (within_sentence OR NOT common_given)"""
    return classified_df.withColumn("is_person", F.expr(is_person_sql))


def _resolve_candidate_mentions(
    mentions_df: DataFrame, classified_df: DataFrame
) -> DataFrame:
    """Keep the mentions whose conditions hold. Given names inherit the full name's gender."""
    people_df = classified_df.where("is_person").select("name", "gender", "is_person")
    # A lowercase full name is excluded as common only if both of its words are common.
    common_terms_df = classified_df.selectExpr("""explode(array_compact(array(
            IF(common_given, given, NULL),
            IF(common_family, family, NULL),
            IF(common_given AND common_family, name, NULL)))) AS unless_common""")
    eligible_df = lookup(mentions_df, people_df, "name").where(
        "name IS NULL OR is_person"
    )
    kind = F.expr(
        "IF(kind = 'given_name', concat(coalesce(gender, 'given'), '_name'), kind)"
    )
    valid_df = lookup(
        eligible_df,
        common_terms_df.distinct(),
        "unless_common",
        "left_anti",
        sample_from=mentions_df,
    )
    return valid_df.withColumn("kind", kind).select(*mentions_df.columns)
