"""Document quality scoring with a Bradley-Terry model.

A document's *strength* is a linear function of its full-text features. The probability that one
document is preferred to another is the logistic function of their strength difference. Strengths
have no natural zero, so the pass threshold is set at a quantile of the corpus.
"""

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.learning import get_consistent_labels, fit_logistic, bottom_k_sample
from tillbook.llm.texts import (
    all_characters,
    code_points,
    decoded,
    apply_text_udf,
    rolling_hashes,
    word_hashes,
)
from tillbook.llm.vectors import to_matrix
from tillbook.sources.scratch import materialise

_SYMBOL, _LOWER, _UPPER, _DIGIT, _SPACE, _STOP = range(6)
_NUM_FEATURES = 28
_SHORT_WORD_BYTES = 3
_L2_PENALTY = 1.0
_PAIRS_PER_DOCUMENT = 4
_QUANTILE_ACCURACY = 100_000


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    drop_share: float | None = None,
    sample_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `doc_id`, `strength` and a `score` in [0, 1] increasing with strength.

    `labels` has `doc_id` and `label` columns. Training pairs are built from at most `sample_rows`
    labelled documents, with label 1 preferred to label 0. The score equals `threshold` at the
    `drop_share` quantile of all strengths. By default, `drop_share` is the fraction of low-quality
    documents in the corpus, estimated from the labels.

    Null texts are scored as empty strings. Returns one row per input row, and identical texts get
    identical scores. Null or conflicting labels are ignored, and ids are deduplicated for training.
    If the sample has only one class, every score is that label; if it is empty, every score is
    `threshold`. Other columns are ignored, and empty input gives empty output.
    """
    features_df = _build_feature_table(docs)
    labelled = get_consistent_labels(labels).join(
        features_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    labelled = materialise(
        labelled.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")), "labels"
    )
    sampled_labels = bottom_k_sample(
        labelled, F.col("draw"), labelled.count(), sample_rows
    )
    sample = _collect_sample_features(sampled_labels, features_df).sort_by("draw")
    features = _feature_matrix(sample)
    is_good = sample["label"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        return _constant_scores(
            features_df, float(is_good[0]) if len(is_good) else threshold
        )

    coefficients = fit_bradley_terry(features, *preference_pairs(is_good, seed))
    strengths_df = _predict_strengths(features_df, coefficients)
    if drop_share is None:
        drop_share = _estimate_bad_fraction(
            strengths_df, features @ coefficients, is_good
        )
    return _calibrate_scores(strengths_df, drop_share, threshold)


def preference_scores(
    docs: DataFrame,
    preferences: DataFrame,
    drop_share: float,
    threshold: float = 0.5,
    sample_pairs: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Score documents like `quality_scores`, training on pairs of `winner` and `loser` ids.

    Training uses at most `sample_pairs` distinct pairs. Each is weighted by its vote count, and
    opposing votes offset each other. Self-pairs and pairs with a null or unknown id are ignored.
    If no valid pairs remain, every score is `threshold`.
    """
    features_df = _build_feature_table(docs)
    id_pairs = preferences.select(
        F.col("winner").cast("long"), F.col("loser").cast("long")
    )
    votes = materialise(
        id_pairs.filter("winner != loser").groupBy(*id_pairs.columns).count(), "votes"
    )
    sample_key = F.xxhash64(F.lit(seed), "winner", "loser")
    sampled_votes = materialise(
        bottom_k_sample(votes, sample_key, votes.count(), sample_pairs), "pairs"
    )
    sampled_ids = sampled_votes.selectExpr(
        "explode(array(winner, loser)) AS doc_id"
    ).distinct()
    sample = _collect_sample_features(sampled_ids, features_df).sort_by("doc_id")
    pairs = sampled_votes.toArrow()

    doc_ids = sample["doc_id"].to_numpy()
    pair_doc_ids = np.stack([pairs["winner"].to_numpy(), pairs["loser"].to_numpy()])
    if not (is_valid := np.isin(pair_doc_ids, doc_ids).all(axis=0)).any():
        return _constant_scores(features_df, threshold)
    winners, losers = np.searchsorted(doc_ids, pair_doc_ids[:, is_valid])
    vote_counts = pairs["count"].to_numpy()[is_valid]
    coefficients = fit_bradley_terry(
        _feature_matrix(sample), winners, losers, vote_counts
    )
    return _calibrate_scores(
        _predict_strengths(features_df, coefficients), drop_share, threshold
    )


def preference_pairs(is_good: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sample a few seeded (good, bad) index pairs per document instead of the cross product."""
    rng = np.random.default_rng(seed)
    good_indices = np.flatnonzero(is_good)
    bad_indices = np.flatnonzero(~is_good)
    num_pairs = _PAIRS_PER_DOCUMENT * max(len(good_indices), len(bad_indices))
    return np.resize(good_indices, num_pairs), rng.permutation(
        np.resize(bad_indices, num_pairs)
    )


def fit_bradley_terry(
    features: np.ndarray,
    winners: np.ndarray,
    losers: np.ndarray,
    votes: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit coefficients that minimise the regularised logistic loss on pairwise feature differences."""
    scale = np.maximum(features.std(axis=0), 0.01)
    differences = (features[winners] - features[losers]) / scale
    return (
        fit_logistic(differences, np.ones(len(differences)), _L2_PENALTY, votes) / scale
    )


def text_features(texts: list[bytes]) -> list[np.ndarray]:
    """Compute character class ratios, repetition ratios and length features for each text."""
    characters = all_characters()
    char_classes = np.full(len(characters), _SYMBOL, np.uint8)
    char_classes[np.strings.isalpha(characters)] = _LOWER
    char_classes[np.strings.isupper(characters)] = _UPPER
    char_classes[np.strings.isdigit(characters)] = _DIGIT
    char_classes[np.strings.isspace(characters)] = _SPACE
    char_classes[code_points(".,;:?'\"-")] = _STOP
    return [_extract_features(text, char_classes) for text in texts]


def _extract_features(text: bytes, char_classes: np.ndarray) -> np.ndarray:
    if not (words := text.split()):
        return np.zeros(_NUM_FEATURES, np.float32)
    class_counts = np.bincount(
        char_classes[code_points(decoded(text))], minlength=_STOP + 1
    )
    hashes = word_hashes(words)
    lines = text.splitlines()
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = np.unique(hashes, return_counts=True)[1]
    trigrams = np.sort(rolling_hashes(hashes, 3))
    count_features = [
        len(word_counts),
        word_counts.max() - 1,
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES),
        min(len(lines), len(words)),
    ]
    ratios = np.concatenate(
        [class_counts / class_counts.sum(), np.divide(count_features, len(words))]
        + [[1 - len(set(lines)) / len(lines)]]
    )
    log_lengths = np.log1p([len(words), word_lengths.mean()])
    return np.concatenate([ratios, np.sqrt(ratios), log_lengths], dtype=np.float32)


def _build_feature_table(docs: DataFrame) -> DataFrame:
    features = apply_text_udf(text_features, "array<float>", F.col("text")).alias(
        "features"
    )
    return materialise(docs.select(F.col("doc_id").cast("long"), features), "features")


def _collect_sample_features(sample_df: DataFrame, features_df: DataFrame) -> pa.Table:
    """Collect a bounded sample with one `features` vector per row, dropping unmatched ids."""
    grouped = features_df.join(F.broadcast(sample_df), "doc_id").groupBy(
        *sample_df.columns
    )
    return grouped.agg(F.min("features").alias("features")).toArrow()


def _feature_matrix(sample: pa.Table) -> np.ndarray:
    return to_matrix(sample["features"], _NUM_FEATURES).astype(np.float64)


def _predict_strengths(features_df: DataFrame, coefficients: np.ndarray) -> DataFrame:
    products = (
        F.col("features")[i] * float(weight) for i, weight in enumerate(coefficients)
    )
    return features_df.select("doc_id", sum(products).alias("strength"))


def _calibrate_scores(
    strengths_df: DataFrame, drop_share: float, threshold: float
) -> DataFrame:
    margin = F.col("strength") - _strength_quantile(strengths_df, drop_share)
    return strengths_df.withColumn(
        "score", _logistic(margin + log(threshold / (1 - threshold)))
    )


def _constant_scores(features_df: DataFrame, score: float) -> DataFrame:
    return features_df.select(
        "doc_id", F.lit(0.0).alias("strength"), F.lit(score).alias("score")
    )


def _estimate_bad_fraction(
    strengths_df: DataFrame, sample_strengths: np.ndarray, is_good: np.ndarray
) -> float:
    """Estimate the corpus's mean probability of low quality from the labelled sample's strengths."""
    centre = (
        np.median(sample_strengths[is_good]) + np.median(sample_strengths[~is_good])
    ).item() / 2
    design_matrix = np.column_stack(
        [sample_strengths - centre, np.ones(len(sample_strengths))]
    )
    slope, intercept = fit_logistic(design_matrix, ~is_good, penalty=1e-3).tolist()
    return strengths_df.agg(
        F.avg(_logistic((F.col("strength") - centre) * slope + intercept))
    ).head()[0]


def _strength_quantile(strengths_df: DataFrame, fraction: float) -> float:
    """Return the midpoint of the strengths on either side of the `fraction` quantile."""
    count = strengths_df.count()
    quantiles = np.clip(
        (round(fraction * count) + np.array([-0.5, 0.5])) / count, 0, 1
    ).tolist()
    lower, upper = strengths_df.agg(
        F.percentile_approx("strength", quantiles, _QUANTILE_ACCURACY)
    ).head()[0]
    # Stay just below the upper value so that documents tied at the cutoff pass.
    return min((lower + upper) / 2, upper - 1e-9)


def _logistic(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))
