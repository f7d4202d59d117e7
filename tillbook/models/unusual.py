"""Compute an anomaly score for each transaction against its card and merchant profiles.

A profile holds the sums needed for the mean and variance of the log amount, plus a count per hour
of day. Scoring is leave-one-out, and every profile is smoothed with a ledger-wide prior so that
cards with little history do not get inflated scores.
Scores are surprisals in nats: 0 is typical, and each additional 1 is about e times rarer.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.attribution import per_terminal, sum_by_merchant
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialise

_HOURS = 24
# Weight of the ledger-wide prior in each card and merchant profile, as a pseudo-count of rows.
_PRIOR_ROWS = 5.0
# A fixed fare has zero variance; this floor keeps a few cents' difference from looking extreme.
_MIN_VARIANCE = 0.01

_DETAIL_COLUMNS = [
    "transaction_nr",
    "card_id",
    "terminal_id",
    "transaction_date",
    "transaction_amount",
]
# A struct join key compares its fields null-safely.
_PAIR = "struct(card_id, terminal_id) AS pair"
_PROFILE_SUMS = {
    "amounts": "IF(size IS NULL, 0, 1)",
    "size_sum": "coalesce(size, 0)",
    "square_sum": "coalesce(size * size, 0)",
    **{f"hour_{hour}": f"IF(hour = {hour}, 1, 0)" for hour in range(_HOURS)},
}


@dataclass(frozen=True)
class _Prior:
    mean: float
    mean_square: float
    hour_shares: list[float]


def unusual_transaction_scores(
    ledger: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return `amount_score`, `hour_score`, `terminal_score` and their sum for every ledger row.

    The amount and hour scores average the card and merchant scores, or use whichever is available.
    The terminal score applies only to a card's sole transaction at a terminal, and is higher for
    cards that rarely use new terminals. Missing values score 0.
    """
    rows = ledger.selectExpr(
        *_DETAIL_COLUMNS,
        "ln(1 + abs(transaction_amount)) AS size",
        "hour(transaction_date) AS hour",
    )
    sums = {name: F.expr(value) for name, value in _PROFILE_SUMS.items()}
    card_profiles = materialise(
        rows.groupBy("card_id").agg(
            *(F.sum(value).alias(name) for name, value in sums.items())
        ),
        "card-habits",
    )
    prior = _estimate_prior(card_profiles)
    visits = rows.groupBy("card_id", "terminal_id").agg(F.count("*").alias("visits"))
    visits = materialise(visits, "visits")

    # Combine the features per card and per card-terminal pair, so each set needs only one join.
    cards = _pack_profiles(card_profiles, "card_id").join(
        _new_terminal_surprisal(visits), "card_id", "left"
    )
    merchant_profiles = sum_by_merchant(
        rows, terminals, merchants.select("merchant_id"), sums=sums
    )
    profiles_by_terminal = per_terminal(
        _pack_profiles(merchant_profiles, "merchant_id"), terminals
    )
    pairs = lookup(visits, profiles_by_terminal, "terminal_id").selectExpr(
        _PAIR,
        "merchant_id",
        "habit",
        "visits = 1 AND terminal_id IS NOT NULL AS is_only_visit",
    )
    scored = _score_against_profile(
        lookup(rows.selectExpr("*", _PAIR), pairs, "pair"), "merchant", prior
    )
    scored = lookup(scored, materialise(cards, "cards"), "card_id", sample_from=rows)
    scored = _score_against_profile(scored, "card", prior)

    components = {
        "amount_score": _mean_ignoring_nulls("card_amount", "merchant_amount"),
        "hour_score": _mean_ignoring_nulls("card_hour", "merchant_hour"),
        "terminal_score": F.expr("coalesce(IF(is_only_visit, novelty, NULL), 0D)"),
    }
    return scored.select(
        *_DETAIL_COLUMNS,
        "merchant_id",
        *(score.alias(name) for name, score in components.items()),
    ).withColumn("score", F.expr(" + ".join(components)))


def _estimate_prior(profiles: DataFrame) -> _Prior:
    totals = profiles.selectExpr(
        *(f"coalesce(sum({name}), 0)" for name in _PROFILE_SUMS)
    ).head()
    amount_count, log_sum, log_square_sum, *hour_counts = totals
    shares = [(count + 1) / (sum(hour_counts) + _HOURS) for count in hour_counts]
    return _Prior(
        log_sum / max(amount_count, 1), log_square_sum / max(amount_count, 1), shares
    )


def _pack_profiles(profiles: DataFrame, key: str) -> DataFrame:
    hour_cols = [f"hour_{hour}" for hour in range(_HOURS)]
    return profiles.selectExpr(
        key,
        f"struct(amounts, size_sum, square_sum, array({', '.join(hour_cols)}) AS hours,"
        f" {' + '.join(hour_cols)} AS timed) AS habit",
    )


def _score_against_profile(df: DataFrame, prefix: str, prior: _Prior) -> DataFrame:
    """Replace the `habit` profile column with the surprisal of each row's amount and hour."""
    profile = F.col("habit")
    log_amount = F.col("size")
    hour = F.col("hour")

    count = profile.amounts - 1 + _PRIOR_ROWS
    mean = (profile.size_sum - log_amount + _PRIOR_ROWS * prior.mean) / count
    mean_square = (
        profile.square_sum - log_amount * log_amount + _PRIOR_ROWS * prior.mean_square
    ) / count
    variance = F.greatest(mean_square - mean * mean, F.lit(_MIN_VARIANCE))

    # An hour scores 0 if the three-hour window centred on it has at least average volume.
    prior_shares = F.lit(prior.hour_shares)
    window_hours = [F.pmod(hour + offset, _HOURS) for offset in (-1, 0, 1)]
    observed = (
        sum(profile.hours[h] + _PRIOR_ROWS * prior_shares[h] for h in window_hours) - 1
    )
    expected = (profile.timed - 1 + _PRIOR_ROWS) * len(window_hours) / _HOURS

    return df.withColumns(
        {
            f"{prefix}_amount": (log_amount - mean) ** 2 / (2 * variance),
            f"{prefix}_hour": F.log(F.greatest(expected, observed) / observed),
        }
    ).drop("habit")


def _new_terminal_surprisal(visits: DataFrame) -> DataFrame:
    """Compute the surprisal of each card using a new terminal."""
    surprisal = "ln((sum(visits) + 1) / count(*)) AS novelty"
    return visits.dropna().groupBy("card_id").agg(F.expr(surprisal))


def _mean_ignoring_nulls(first: str, second: str) -> Column:
    return F.coalesce((F.col(first) + F.col(second)) / 2, first, second, F.lit(0.0))
