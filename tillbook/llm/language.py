"""Nearest-centroid language identification, with several TF-IDF centroids per language.

Each text is represented as an L2-normalised vector of hashed character 1-, 2- and 3-grams, with
runs of non-letters collapsed to a single space. Short texts have low similarity to every centroid,
so the rejection threshold is calibrated on training texts of the same language and length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bit_filter import BitFilter
from tillbook.llm.learning import k_means, sample_per_label
from tillbook.llm.texts import (
    all_characters,
    code_points,
    decoded,
    apply_text_udf,
    rolling_hashes,
    utf8,
)
from tillbook.llm.vectors import to_matrix
from tillbook.sources.scratch import materialise

UNDETERMINED = "und"

_HASH_BITS = 14
_DIMENSIONS = 1 << _HASH_BITS
_MIN_BAND_DOCUMENTS = 3
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, rejected: boolean, letters: long>"
)


class LanguagePrediction(NamedTuple):
    lang_pred: str
    score: float
    rejected: bool
    letters: int


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier. `centroids` has one column per entry in `languages`.

    `usual` maps each language to text lengths and the median training cosine similarity at each.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    usual: dict[str, np.ndarray] = field(default_factory=dict)

    def verdicts(self, text: Column, tolerance: float = 0.0) -> Column:
        """Predict the language, rejecting scores below `tolerance` times the expected cosine."""

        def predict_batch(texts: list[bytes]) -> list[LanguagePrediction]:
            is_letter = _letter_table()
            return [
                self._verdict(_Terms.of(text, is_letter), tolerance) for text in texts
            ]

        return apply_text_udf(predict_batch, _PREDICTION_SCHEMA, text)

    def rejects(self, tolerance: float) -> Column:
        """Compute the rejection flag of `verdicts` from `lang_pred`, `score` and `letters`."""

        @F.arrow_udf("boolean")
        def is_rejected(
            languages: pa.Array, cosines: pa.Array, lengths: pa.Array
        ) -> pa.Array:
            rows = zip(languages.to_pylist(), cosines.to_pylist(), lengths.to_pylist())
            return pa.array([self._is_far(*row, tolerance) for row in rows], pa.bool_())

        return is_rejected("lang_pred", "score", "letters")

    def _verdict(self, terms: "_Terms", tolerance: float) -> LanguagePrediction:
        if not terms.letters or not self.languages:
            return LanguagePrediction(UNDETERMINED, 0.0, True, terms.letters)
        cosines = terms.weights(self.idf) @ self.centroids[terms.dimensions]
        language = self.languages[cosines.argmax()]
        cosine = min(float(cosines.max()), 1.0)
        is_rejected = self._is_far(language, cosine, terms.letters, tolerance)
        return LanguagePrediction(language, cosine, is_rejected, terms.letters)

    def _is_far(
        self, language: str, cosine: float, num_letters: int, tolerance: float
    ) -> bool:
        if not num_letters or not self.languages:
            return True
        return cosine < tolerance * self._usual_cosine(language, num_letters)

    def _usual_cosine(self, language: str, num_letters: int) -> float:
        if language not in self.usual:
            return 0.0
        lengths, cosines = self.usual[language]
        # Below the calibrated lengths, similarity scales with the square root of the n-gram count.
        scale = min(1.0, num_letters / lengths[0]) ** 0.5
        return float(np.interp(np.log(num_letters), np.log(lengths), cosines) * scale)


@dataclass(frozen=True)
class ClassifiedCorpus:
    """Documents, a model trained on a subset of them, and their materialised predictions."""

    docs: DataFrame
    model: LanguageModel
    nearest: DataFrame

    def identified(self, tolerance: float = 0.5) -> DataFrame:
        """Return the same result as `identify_languages` without rescanning the texts."""
        rejected = self.model.rejects(tolerance).alias("rejected")
        return self.nearest.select("doc_id", "lang_pred", "score", rejected)

    def kept(self, tolerance: float = 0.5) -> DataFrame:
        """Filter like `drop_rejected`, rescoring only texts whose hash matches a rejected one."""
        rejected = BitFilter.of(
            self.nearest.filter(self.model.rejects(tolerance)).select("digest")
        )
        is_suspect = rejected.condition(self.docs.sparkSession, _digest())
        flagged = self.docs.select(
            F.struct("*").alias("row"), is_suspect.alias("is_suspect")
        )
        prediction = self.model.verdicts(
            F.when(F.col("is_suspect"), F.col("row.text")), tolerance
        )
        return flagged.filter(~(F.col("is_suspect") & prediction["rejected"])).select(
            "row.*"
        )


def fit_languages(
    docs: DataFrame, centroids_per_language: int = 4, sample_rows: int = 1_000
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies and median cosine similarities use all such rows. Centroids are fitted on
    at most `sample_rows` distinct texts per language, and a task retains only their n-gram counts,
    regardless of text length. The number of languages is unlimited; each centroid adds 64 KB to
    the model.
    """
    model = _fit_centroids(docs, centroids_per_language, sample_rows)
    predictions = _predict_nearest_language(
        docs.filter(F.isnotnull("lang")), model, F.col("lang")
    )
    return replace(model, usual=_compute_median_cosines(predictions))


def fit_and_classify_corpus(
    docs: DataFrame,
    is_train: Column,
    centroids_per_language: int = 4,
    sample_rows: int = 1_000,
) -> ClassifiedCorpus:
    """Fit a model as in `fit_languages` on rows matching `is_train`, then classify all of `docs`.

    The predictions are reused for the median cosine similarities, saving a pass over the texts.
    Rows where `is_train` is null are excluded from training.
    """
    model = _fit_centroids(docs.filter(is_train), centroids_per_language, sample_rows)
    label = F.when(is_train, F.col("lang"))
    scored = materialise(
        _predict_nearest_language(docs, model, label, F.col("doc_id"), _digest()),
        "languages",
    )
    return ClassifiedCorpus(
        docs, replace(model, usual=_compute_median_cosines(scored)), scored
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `rejected` for each document.

    The score is the cosine similarity to the nearest centroid, with ties broken by language name.
    A text scoring below `tolerance` times the expected cosine is rejected but keeps its prediction.

    Null texts and texts without letters are labelled `und`, score 0 and are rejected, as are all
    texts if the model is empty. Texts are never truncated. Each input row produces one output row,
    other columns are ignored, and empty input returns an empty result.
    """
    scored = docs.select(
        "doc_id", model.verdicts(F.col("text"), tolerance).alias("verdict")
    )
    return scored.select(
        "doc_id", "verdict.lang_pred", "verdict.score", "verdict.rejected"
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Return the rows that `identify_languages` accepts, unchanged and without a shuffle."""
    return docs.filter(~model.verdicts(F.col("text"), tolerance)["rejected"])


class _Terms(NamedTuple):
    """Sparse term frequencies of a text: hashed n-gram feature indices and their counts."""

    dimensions: np.ndarray
    counts: np.ndarray
    letters: int

    @classmethod
    def of(cls, text: bytes, is_letter: np.ndarray) -> "_Terms":
        codes = code_points(f" {decoded(text).lower()} ")
        letter_mask = is_letter[codes]
        keep_mask = letter_mask | np.concatenate([[True], letter_mask[:-1]])
        codes = np.where(letter_mask, codes, ord(" "))[keep_mask].astype(np.uint64)
        hashes = np.concatenate([rolling_hashes(codes, width) for width in (1, 2, 3)])
        counts = np.bincount((hashes >> 64 - _HASH_BITS).view(np.int64))
        dimensions = np.flatnonzero(counts > 0)
        return cls(dimensions, counts[dimensions], int(np.count_nonzero(letter_mask)))

    def weights(self, idf: np.ndarray) -> np.ndarray:
        tfidf = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.dimensions]
        return tfidf / np.sqrt(tfidf @ tfidf)


def _letter_table() -> np.ndarray:
    return np.strings.isalpha(all_characters())


def _digest() -> Column:
    return F.xxhash64(utf8(F.col("text"))).alias("digest")


def _fit_centroids(
    docs: DataFrame, centroids_per_language: int, sample_rows: int
) -> LanguageModel:
    labelled = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string").alias("label"), utf8(F.col("text")).alias("text")
    )
    label_counts, idf = _compute_label_counts_and_idf(labelled)

    def cluster_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter, terms_by_hash = _letter_table(), {}
        for batch in batches:
            label = batch["label"][0]
            for sample_hash, text in zip(batch["draw"].to_pylist(), batch["text"]):
                terms_by_hash[sample_hash] = _Terms.of(text.as_py(), is_letter)
        doc_terms = [
            terms for _, terms in sorted(terms_by_hash.items()) if terms.letters
        ]
        vectors = np.zeros((len(doc_terms), _DIMENSIONS), np.float32)
        for vector, terms in zip(vectors, doc_terms):
            vector[terms.dimensions] = terms.weights(idf)
        means = k_means(vectors, centroids_per_language) if doc_terms else []
        normed = pa.array(
            [mean / np.linalg.norm(mean) for mean in means], pa.list_(pa.float32())
        )
        yield pa.record_batch(
            {"label": pa.repeat(label, len(normed)), "centroid": normed}
        )

    centroid_table = (
        sample_per_label(labelled, _digest(), label_counts, sample_rows)
        .groupBy("label")
        .applyInArrow(cluster_language, "label string, centroid array<float>")
        .toArrow()
        .sort_by("label")
    )
    centroids = np.ascontiguousarray(
        to_matrix(centroid_table["centroid"], _DIMENSIONS).T
    )
    return LanguageModel(idf, centroid_table["label"].to_pylist(), centroids)


def _compute_label_counts_and_idf(
    labelled: DataFrame,
) -> tuple[dict[str, int], np.ndarray]:
    """Compute distinct text counts per label and smoothed IDF per dimension in a single pass.

    Partial counts are keyed by either (label, text digest) or (null, dimension). An extra dimension
    holds the total document count.
    """
    columns = ["label", "key", "documents"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter = _letter_table()
        doc_freqs = np.zeros(_DIMENSIONS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                if (terms := _Terms.of(text.as_py(), is_letter)).letters:
                    doc_freqs[terms.dimensions] += 1
                    doc_freqs[-1] += 1
            labels = batch["label"].cast(pa.string())
            yield pa.record_batch(
                [labels, batch["digest"], np.ones(len(batch), np.int64)], columns
            )
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            [pa.nulls(len(seen), pa.string()), seen, doc_freqs[seen]], columns
        )

    totals = (
        labelled.select("label", _digest(), "text")
        .mapInArrow(count_partition, "label string, key long, documents long")
        .groupBy("label", F.when(F.isnull("label"), F.col("key")))
        .agg(F.sum("documents"), F.count_distinct("key"))
    )
    counts, doc_freqs = {}, np.zeros(_DIMENSIONS + 1)
    for label, dimension, total, num_distinct in totals.collect():
        if label is None:
            doc_freqs[dimension] = total
        else:
            counts[label] = num_distinct
    return counts, (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(
        np.float32
    )


def _predict_nearest_language(
    docs: DataFrame, model: LanguageModel, label: Column, *extra_cols: Column
) -> DataFrame:
    prediction = model.verdicts(F.col("text")).alias("verdict")
    scored = docs.select(*extra_cols, label.cast("string").alias("label"), prediction)
    return scored.select("*", "verdict.*").drop("verdict", "rejected")


def _compute_median_cosines(predictions: DataFrame) -> dict[str, np.ndarray]:
    """Return median length and cosine of correct predictions per language and log2 length band."""
    bands = (
        predictions.filter("label = lang_pred AND letters > 0")
        .distinct()
        .groupBy("label", F.floor(F.log2("letters")))
        .agg(
            F.percentile_approx("letters", 0.5),
            F.percentile_approx("score", 0.5),
            F.count("*"),
        )
        .collect()
    )
    medians = {}
    for language, _, num_letters, cosine, num_docs in sorted(bands):
        if num_docs >= _MIN_BAND_DOCUMENTS:
            medians.setdefault(language, []).append((num_letters, cosine))
    return {language: np.array(pairs).T for language, pairs in medians.items()}
