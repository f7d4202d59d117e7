"""Toxicity scoring based on compression distance to two zstandard dictionaries.

A text is split into overlapping word windows, and each is compressed with both the toxic and the
non-toxic (`ordinary`) dictionary. Where the toxic dictionary compresses better, the two sizes give
the passage a discrete *grade*. Each grade's log odds are calibrated on held-out documents. A
document is scored by its most toxic span, so a short passage is not diluted in a long text.
Non-toxic texts tend to repeat their false-positive passages, so repeats within a span get a
separate weight, which is also calibrated.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillbook.llm.dictionaries import (
    CompressionScorer,
    CompressionDictionaries,
    plain_words,
    train_dictionaries,
)
from tillbook.llm.groups import group_round_robin
from tillbook.llm.learning import (
    get_consistent_labels,
    fit_logistic,
    bottom_k_sample,
    sigmoid,
)
from tillbook.llm.texts import apply_text_udf, utf8
from tillbook.sources.scratch import materialise

_FOLDS = 3

# A grade is the fraction of compressed size that the toxic dictionary saves over the ordinary one,
# in fifths, plus five if the toxic dictionary compresses the passage to almost nothing.
_STEPS = 5
_NEARLY_FREE_BYTES = 2
_GRADES = 2 * _STEPS + 1
# Candidate weights for a repeat, relative to its first occurrence.
_REPEAT_WEIGHTS = [tenths / 10 for tenths in range(1, 11)]

_TRIAL_SCHEMA = (
    "trial int, toxic binary, ordinary binary,"
    " graded array<struct<label: int, grades: binary, earlier: binary, vocabulary: int>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, per-grade log odds, repeat weight and logistic coefficients."""

    dictionaries: CompressionDictionaries
    evidence: np.ndarray
    repeat_weight: float
    coefficients: np.ndarray

    def scores(self, texts: list[bytes]) -> list[float]:
        graded = _grade_texts(texts, self.dictionaries)
        features = (
            _document_inputs(doc, self.evidence, self.repeat_weight) for doc in graded
        )
        return [float(sigmoid(x @ self.coefficients)) for x in features]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 12 << 20,
    window_words: int = 8,
    dictionary_bytes: int = 110 << 10,
) -> ToxicityModel:
    """Fit a model from document-level labels, where `label` is 1 for toxic and 0 for non-toxic.

    Each label's sample has at most `sample_rows` documents and `sample_bytes` of text, and
    contributes at most `dictionary_bytes` of passages to the dictionaries. Phrases of up to half of
    `window_words` are scored as a unit. Null or conflicting labels are dropped, and an id with
    several texts uses the lexicographically smallest. With only one class, scores are biased
    towards it; with no labels, they are near 0.
    """
    labels = get_consistent_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labels = materialise(labels, "labels")
    label_counts = dict(labels.groupBy("label").count().collect())
    schema = to_arrow_schema(DataType.fromDDL(_TRIAL_SCHEMA))

    def run_trial(sample: pa.Table) -> pa.Table:
        """Train on all but one fold and grade the held-out fold. The last trial trains on all."""
        trial_id = sample["trial"][0].as_py()
        train_texts = ([], [])
        held_out_texts = ([], [])
        for row in sample.to_pylist():
            (held_out_texts if row["fold"] == trial_id else train_texts)[
                row["label"]
            ].append(row["text"])
        trained = train_dictionaries(
            train_texts[1], train_texts[0], window_words, dictionary_bytes
        )
        graded = [
            (label, *doc)
            for label in (0, 1)
            for doc in _grade_texts(held_out_texts[label], trained)
        ]
        return pa.table(
            [[trial_id], [trained.toxic], [trained.ordinary], [graded]], schema=schema
        )

    sample = _sample_per_label(
        docs, labels, label_counts, sample_rows, sample_bytes
    ).select(
        "label",
        "text",
        F.pmod(F.hash("text"), F.lit(_FOLDS)).alias("fold"),
        F.explode(F.sequence(F.lit(0), F.lit(_FOLDS))).alias("trial"),
    )
    if not (
        trials := group_round_robin(sample, "trial", _FOLDS + 1)
        .applyInArrow(run_trial, _TRIAL_SCHEMA)
        .collect()
    ):
        untrained = CompressionDictionaries(b"", b"", window_words)
        return ToxicityModel(untrained, np.zeros(_GRADES), 1.0, np.array([-10.0, 0.0]))
    final_trial = max(trials, key=lambda result: result.trial)
    dictionaries = CompressionDictionaries(
        bytes(final_trial.toxic), bytes(final_trial.ordinary), window_words
    )
    graded = sorted(tuple(row) for result in trials for row in result.graded)
    return ToxicityModel(dictionaries, *_calibrate(graded, label_counts))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that a document is toxic given its full text.

    A null text is treated as empty and scored as having no evidence. Each input row produces one
    output row, and identical texts get identical scores. Other columns are ignored, and empty
    input produces empty output.
    """
    return docs.select(
        "doc_id", apply_text_udf(model.scores, "double", F.col("text")).alias("score")
    )


def _sample_per_label(
    docs: DataFrame, labels: DataFrame, label_counts: dict, rows: int, size: int
) -> DataFrame:
    """Sample documents in hash order, up to `rows` rows and `size` bytes of `text` per `label`."""
    doc_hash = F.xxhash64("doc_id")
    label_col = F.col("label")
    ordinary, toxic = (
        bottom_k_sample(
            labels.where(label_col == label), doc_hash, label_counts.get(label, 0), rows
        )
        for label in (0, 1)
    )
    sample = (
        docs.select(F.col("doc_id").cast("long"), utf8(F.col("text")).alias("text"))
        .join(F.broadcast(ordinary.union(toxic)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .where(F.length("text") <= size)
    )
    sample = materialise(sample, "sample")
    remaining_bytes = [size, size]
    hash_cutoffs = [0, 0]
    for hash_value, label, length in sorted(
        sample.select(doc_hash, label_col, F.length("text")).collect()
    ):
        remaining_bytes[label] -= length
        if remaining_bytes[label] >= 0:
            hash_cutoffs[label] = hash_value
    return sample.where(doc_hash <= F.lit(hash_cutoffs)[label_col])


class _Graded(NamedTuple):
    """The grade of the passage starting at each word of a text, and the distinct word count.

    A *hit* is a passage with a grade above 0. For each hit, `earlier` holds the position of the
    passage's previous occurrence, or -1.
    """

    grades: bytes
    earlier: bytes
    vocabulary: int

    @classmethod
    def of(
        cls, words: list[bytes], hits: Iterable[tuple[int, bytes, int]]
    ) -> "_Graded":
        """Build from `(position, passage, grade)` hits ordered by position."""
        grades = bytearray(len(words))
        last_seen = {}
        prev_positions = []
        for position, passage, grade in hits:
            grades[position] = grade
            prev_positions.append(last_seen.get(passage, -1))
            last_seen[passage] = position
        return cls(
            bytes(grades), np.array(prev_positions, np.int32).tobytes(), len(set(words))
        )

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(self.grades, np.uint8), np.frombuffer(
            self.earlier, np.int32
        )

    def tally(self) -> np.ndarray:
        """Count the words of each grade, excluding repeated hits."""
        grades, prev_positions = self.arrays()
        repeats = grades[grades > 0][prev_positions >= 0]
        return np.bincount(grades, minlength=_GRADES) - np.bincount(
            repeats, minlength=_GRADES
        )


def _grade_texts(
    texts: list[bytes], dictionaries: CompressionDictionaries
) -> list[_Graded]:
    scorer = CompressionScorer(dictionaries)

    def grade_passage(passage: bytes) -> int:
        toxic_size, ordinary_size = scorer.sizes(passage)
        savings_ratio = (ordinary_size - toxic_size) / max(
            ordinary_size, ordinary_size - toxic_size
        )
        return ceil(_STEPS * savings_ratio) + _STEPS * (
            toxic_size <= _NEARLY_FREE_BYTES
        )

    return [
        _Graded.of(
            words, ((*hit, grade_passage(hit[1])) for hit in scorer.passages(words))
        )
        for words in map(plain_words, texts)
    ]


def _calibrate(
    graded: list[tuple], label_counts: dict
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the per-grade log odds, the repeat weight and the logistic coefficients.

    The last two are chosen to minimise log loss, weighted to the true class proportions.
    """
    labels = np.array([label for label, *_ in graded])
    docs = [_Graded(*fields) for _, *fields in graded]
    grade_counts = np.zeros((2, _GRADES))
    np.add.at(grade_counts, labels, [doc.tally() for doc in docs])
    prior_odds = (grade_counts[1].sum() + 1) / (grade_counts[0].sum() + 1)
    log_odds = np.log(
        (grade_counts[1] + prior_odds) / (grade_counts[0] + 1) / prior_odds
    )

    sample_counts = Counter(labels.tolist())
    weights = np.array(
        [label_counts[label] / sample_counts[label] for label in labels.tolist()]
    )

    def fit(repeat_weight: float) -> tuple[float, float, np.ndarray]:
        features = np.array(
            [_document_inputs(doc, log_odds, repeat_weight) for doc in docs]
        )
        coefficients = fit_logistic(features, labels, penalty=0.1, weights=weights)
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits),
            repeat_weight,
            coefficients,
        )

    _, repeat_weight, coefficients = min(map(fit, _REPEAT_WEIGHTS))
    return log_odds, repeat_weight, coefficients


def _document_inputs(
    doc: _Graded, log_odds: np.ndarray, repeat_weight: float
) -> np.ndarray:
    """Build the feature vector: an intercept and the most toxic span's log odds above baseline.

    Among n distinct non-toxic words, the best span reaches log odds of about log n by chance.
    """
    baseline = log(1 + doc.vocabulary)
    return np.array(
        [1.0, max(_max_span_evidence(doc, log_odds, repeat_weight) - baseline, 0.0)]
    )


def _max_span_evidence(
    doc: _Graded, log_odds: np.ndarray, repeat_weight: float
) -> float:
    """Return the maximum log odds of any span, scaling repeats within it by `repeat_weight`.

    Each hit's gain is stored as a credit. A penalty applies to spans starting at or before a given
    position, so it consumes credits from that position backwards. The remaining credits sum to the
    score of the best span ending at the current hit.
    """
    grades, prev_positions = doc.arrays()
    if not len(prev_positions):
        return 0.0
    hits = np.flatnonzero(grades)
    gains = np.maximum(log_odds, 0)[grades[hits]]
    losses = np.diff(np.cumsum(np.maximum(-log_odds, 0)[grades])[hits], prepend=0)
    positions, credits, total, best = [], [], 0.0, 0.0
    for position, prev_position, gain, loss in zip(
        *(array.tolist() for array in (hits, prev_positions, gains, losses))
    ):
        for max_start, penalty in (
            (position, loss),
            (prev_position, (1 - repeat_weight) * gain),
        ):
            i = bisect_right(positions, max_start)
            while i and penalty > 0:
                i -= 1
                deducted = min(penalty, credits[i])
                penalty, total, credits[i] = (
                    penalty - deducted,
                    total - deducted,
                    credits[i] - deducted,
                )
                if not credits[i]:
                    del positions[i], credits[i]
        positions.append(position)
        credits.append(gain)
        total += gain
        best = max(best, total)
    return best
