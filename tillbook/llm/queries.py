"""Queries that run each corpus operator on its full table, given a session and a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    exact_search,
    filter_audit,
    language,
    mixing,
    multi_index,
    packing,
    pii,
    quality,
    simhash,
    substrings,
    tokens,
    toxicity,
)
from tillbook.llm.learning import assign_fold

_log = logging.getLogger(__name__)

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

QUALITY_PASS_MARK = 0.3
TOXICITY_THRESHOLD = 0.5

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.tillbook.surrogateSecret"
_TRIAL_KEY = "public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mixing_plan(docs: DataFrame) -> DataFrame:
    """Compute how many times each document is sampled, cycling source weights through 3, 1, 2."""
    sizes = mixing.measure_documents(docs)
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.mix_sources(sizes, weights, BUDGET_SHARE, MAX_EPOCHS)


def detect_languages(docs: DataFrame) -> language.ClassifiedCorpus:
    """Classify `docs` by language, holding out one third of them from training."""
    return language.fit_and_classify_corpus(docs, ~_is_held_out(fold=1, folds=3))


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key, or a non-secret fallback for trial runs."""
    if not (key := spark.conf.get(SURROGATE_KEY_SETTING, None)):
        _log.warning(
            "%s is not set, so surrogates use a public key", SURROGATE_KEY_SETTING
        )
    return (key or _TRIAL_KEY).encode()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = tokens.tokenizer_file(VOCABULARY)
    chunks = tokens.token_pieces(docs, vocabulary, END_ID, SEQUENCE_TOKENS)
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a budget of 1.5 times the corpus."""
    return mixing_plan(read_table(spark, data_dir, "documents")).drop("digest")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    clusters = simhash.simhash_classes(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 quantised embeddings by inner product for every 50th id."""
    vectors = exact_search.quantise(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return exact_search.exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 20-word windows that occur earlier in the corpus."""
    deduplicated = substrings.remove_repeats(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "spans")


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = _training_labels(spark, data_dir, "quality")
    return _predictions(
        quality.quality_scores(docs, labels, QUALITY_PASS_MARK), QUALITY_PASS_MARK
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest language and whether the match is rejected as too distant."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(fold=1, folds=3).alias("held_out")
    predictions = detect_languages(docs).identified()
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th id, at a target recall of 0.96."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = multi_index.build_index(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    depth = multi_index.estimate_depth_for_recall(index, queries, k=20, recall=0.96)
    return multi_index.search(index, queries, k=20, depth=depth)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _training_labels(spark, data_dir, "toxic"))
    return _predictions(toxicity.toxicity_scores(docs, model), TOXICITY_THRESHOLD)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the spans of its surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced = pii.replace_personal_data(
        docs, surrogate_key(spark), spans_column="surrogates"
    )
    return replaced.withColumn("n_replaced", F.size("surrogates"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that five common filters remove per source, in all 120 filter orders."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    filters = dict(zip("ABCDE", filter_audit.text_filters()))
    docs = read_table(spark, data_dir, "documents")
    return filter_audit.audit_filters(docs, filters, F.col("source"), labels)


def _is_held_out(fold: int = 0, folds: int = 5) -> Column:
    return assign_fold(F.col("doc_id"), folds).eqNullSafe(fold)


def _training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _predictions(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )
