"""Bounded sampling utilities and small in-memory models to fit on the samples."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NEWTON_ITERATIONS = 50
_LLOYD_ITERATIONS = 20
_POINT_BATCH_SIZE = 1_024
# Extra rows so that sampling variance does not leave even a very small sample below its limit.
_OVERSAMPLE_MARGIN = 64


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Return the CRC-32 of the id string modulo `num_folds`, which other tools can reproduce."""
    return F.crc32(doc_id.cast("string")) % num_folds


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one row per `doc_id` with a `label` of 0 or 1, dropping ids whose labels conflict."""
    return (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def bottom_k_sample(
    df: DataFrame, sample_hash: Column, num_rows: int, limit: int
) -> DataFrame:
    """Return the `limit` rows with the lowest 64-bit `sample_hash`, in ascending order.

    `num_rows` is the input row count, used to prefilter to about twice the limit during the scan.
    Sorting alone would send every partition's lowest rows to a single task, which amounts to the
    whole table when partitions are small.
    """
    fraction = (2 * limit + _OVERSAMPLE_MARGIN) / max(num_rows, 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(limit)
    )


def sample_per_label(
    df: DataFrame, sample_hash: Column, counts: dict, limit: int
) -> DataFrame:
    """Return the rows with the `limit` lowest distinct `sample_hash` values for each `label`.

    `counts` holds the number of distinct hashes per label, so duplicates count once. It is used to
    prefilter each label to about twice the limit before any shuffle.
    """
    fractions = (
        F.lit(item) for label, n in counts.items() for item in (label, 2 * limit / n)
    )
    hashed = df.withColumn("draw", F.shiftrightunsigned(sample_hash, 11) / 2.0**53)
    if not counts:
        return hashed.limit(0)
    return (
        hashed.filter(F.col("draw") < F.create_map(*fractions)[F.col("label")])
        .dropDuplicates(["label", "draw"])
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(F.col("place") <= limit)
        .drop("place")
    )


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit logistic regression coefficients with an L2 `penalty`, using Newton's method."""

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        log_loss = np.sum(weights * (np.logaddexp(0, logits) - targets * logits))
        return log_loss + 0.5 * penalty * candidate @ candidate

    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_ITERATIONS):
        probs = sigmoid(features @ coefficients)
        neg_gradient = (
            features.T @ (weights * (targets - probs)) - penalty * coefficients
        )
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(
            hessian + penalty * np.eye(len(neg_gradient)), neg_gradient
        )
        current_loss = compute_loss(coefficients)
        while (
            compute_loss(coefficients + step) > current_loss
            and np.abs(step).max() > 1e-9
        ):
            step /= 2
        coefficients += step
        if np.abs(step).max() < 1e-6:
            break
    return coefficients


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid by Euclidean distance."""
    offsets = 0.5 * np.sum(centroids**2, axis=1)
    batches = np.split(points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE))
    return np.concatenate(
        [np.argmax(batch @ centroids.T - offsets, axis=1) for batch in batches]
    )


def k_means(points: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Fit up to `k` centroids using Lloyd's algorithm. Requires at least one point."""
    unique_indices = list(
        {hash(point.tobytes()): i for i, point in enumerate(points)}.values()
    )
    centroids = points[np.random.default_rng(seed).permutation(unique_indices)[:k]]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = nearest_centroids(points, centroids)
        means = [
            points[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        ]
        prev_centroids = centroids
        centroids = np.array(means)
        if np.array_equal(prev_centroids, centroids):
            break
    return centroids
