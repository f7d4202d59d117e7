"""Cluster merchants by their hourly transaction distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.attribution import sum_by_merchant
from tillbook.sources.scratch import materialise

_HOURS = range(24)
# K-means can converge to a poor local optimum. Try up to _MAX_STARTS seeds, stopping once the
# clusters explain at least _GOOD_FIT of the variance between profiles.
_MAX_STARTS = 5
_GOOD_FIT = 0.6


def merchant_segments(
    ledger: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    num_segments: int = 5,
    min_rows: int = 30,
) -> DataFrame:
    """Return each merchant's peak hour and k-means `segment`, based on its hourly profile.

    Merchants with fewer than `min_rows` rows get a null segment, as their profiles are too noisy.
    """
    profiles = materialise(hourly_profiles(ledger, terminals, merchants), "profiles")
    profiles = profiles.withColumn("features", array_to_vector(F.col("profile")))
    has_enough_rows = F.col("row_count") >= min_rows
    if model := _fit_best_kmeans(profiles.filter(has_enough_rows), num_segments):
        profiles = model.transform(profiles)
    else:
        profiles = profiles.withColumn("prediction", F.lit(0))
    segment = F.when(has_enough_rows, F.col("prediction"))
    return profiles.select(
        "merchant_id", "row_count", "peak_hour", segment.alias("segment")
    )


def hourly_profiles(
    ledger: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return each merchant's share of rows per hour of day and its peak hour (earliest on ties)."""
    hourly = sum_by_merchant(
        ledger.filter("transaction_date IS NOT NULL"),
        terminals,
        merchants.select("merchant_id"),
        by=[F.hour("transaction_date").alias("hour")],
    )
    counts = ", ".join(f"sum(IF(hour = {hour}, row_count, 0))" for hour in _HOURS)
    return (
        hourly.groupBy("merchant_id")
        .agg(
            F.sum("row_count").alias("row_count"), F.expr(f"array({counts}) AS counts")
        )
        .selectExpr(
            "merchant_id",
            "row_count",
            "CAST(array_position(counts, array_max(counts)) - 1 AS INT) AS peak_hour",
            "transform(counts, rows -> rows / row_count) AS profile",
        )
    )


def _fit_best_kmeans(profiles: DataFrame, num_segments: int) -> KMeansModel | None:
    """Return the lowest-cost k-means model, or `None` with fewer than two distinct profiles."""
    variances = " + ".join(f"var_pop(profile[{hour}])" for hour in _HOURS)
    total_sum_of_squares = profiles.selectExpr(f"count(*) * ({variances})").head()[0]
    if not total_sum_of_squares:
        return None
    models = []
    for seed in range(_MAX_STARTS):
        models.append(
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-9).fit(profiles)
        )
        if models[-1].summary.trainingCost <= (1 - _GOOD_FIT) * total_sum_of_squares:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
