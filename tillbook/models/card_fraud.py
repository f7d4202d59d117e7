"""Score cards for fraud with a model trained on investigators' labels.

The balance checks also flag legitimate top-ups and faulty terminals. A logistic regression on the
type and number of a card's balance discrepancies separates these from cloning and tampering.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators import fraud
from tillbook.schemas import UNREADABLE_BALANCE
from tillbook.sources.scratch import materialise

_RIDGE_PENALTY = 0.02


def card_fraud_scores(
    feed: DataFrame, ledger: DataFrame, reviews: DataFrame, train_before: date
) -> DataFrame:
    """Return a fraud `score` between 0 and 1 per card, trained on reviews before `train_before`.

    Reviews on or after that date are marked as 'holdout' and do not affect any score.
    """
    transactions = feed.select(*fraud.DETAIL_COLUMNS).unionByName(
        ledger.select(*fraud.DETAIL_COLUMNS)
    )
    features = card_features(transactions)
    feature_cols = features.columns[1:]
    review_set = (
        F.when(F.col("reviewed_on").isNull(), "unreviewed")
        .when(F.col("reviewed_on") < train_before, "train")
        .otherwise("holdout")
    )
    cards = (
        features.join(reviews.filter("card_id IS NOT NULL"), "card_id", "full")
        .select("card_id", review_set.alias("review_set"), "is_fraud", *feature_cols)
        .fillna(0.0, feature_cols)
    )
    cards = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        materialise(cards, "card-features")
    )
    return _with_score(cards).select("card_id", "review_set", "is_fraud", "score")


def card_features(transactions: DataFrame) -> DataFrame:
    """Build log-scaled card features: transaction count, and count and sum per discrepancy type."""
    steps = fraud.card_steps(transactions, distinct=True).select(
        "card_id",
        F.when(fraud.follows_known_balance(), fraud.jump())
        .cast("double")
        .alias("jump"),
        F.when(F.col("card_new_value") != UNREADABLE_BALANCE, fraud.excess())
        .cast("double")
        .alias("excess"),
    )
    features = [F.log1p(F.count("*")).alias("transactions")]
    for kind, amount in _discrepancy_amounts().items():
        features.append(F.log1p(F.count(amount)).alias(f"{kind}_count"))
        features.append(F.log1p(F.sum(amount)).alias(f"{kind}_size"))
    return steps.groupBy("card_id").agg(*features)


def _discrepancy_amounts() -> dict[str, Column]:
    """Map each discrepancy type to its amount, which is null on rows where it does not apply.

    Whole-dollar increases are a separate type because people top up in whole dollars.
    """
    jump, excess = F.col("jump"), F.col("excess")
    return {
        "whole_rise": F.when((jump > 0) & (jump % 1 == 0), jump),
        "odd_rise": F.when((jump > 0) & (jump % 1 != 0), jump),
        "drop": F.when(jump < 0, -jump),
        "undercharge": F.when(excess > 0, excess),
        "overcharge": F.when(excess < 0, -excess),
    }


def _with_score(cards: DataFrame) -> DataFrame:
    training = cards.filter("review_set = 'train'")
    review_count, fraud_count = training.agg(
        F.count("*"), F.count_if(F.col("is_fraud") == 1)
    ).head()
    if fraud_count in (0, review_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return cards.withColumn("score", F.lit((fraud_count + 1) / (review_count + 2)))
    # Iteratively reweighted least squares converges in a few passes; gradient descent needs dozens.
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="is_fraud",
        predictionCol="score",
        regParam=_RIDGE_PENALTY,
        tol=1e-4,
    )
    # Round for reproducibility: the last digits depend on the summation order across tasks.
    return (
        regression.fit(training)
        .transform(cards)
        .withColumn("score", F.round("score", 9))
    )
