"""Tests that the ML models are accurate on unseen data and free of data leakage."""

import math
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import count_rows, create_df, run_sql, write_tables
from tillbook import Books
from tillbook.models.card_fraud import card_fraud_scores
from tillbook.models.forecast import merchant_takings_forecast
from tillbook.models.unusual import unusual_transaction_scores
from tillbook.queries import estimates
from tillbook.queries.common_sql import with_tables
from tillbook.queries.defaults import FORECAST_FROM, HOLDOUT_FROM
from tillbook.schemas import CARD_REVIEWS, FEED, LEDGER, MERCHANTS, TERMINALS


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, test_data):
    return str(test_data / request.param)


def test_fraud_model_meets_holdout_auc_threshold(spark, data_dir):
    holdout_rows = (
        estimates.card_fraud_model(spark, data_dir)
        .filter("review_set = 'holdout'")
        .collect()
    )
    non_fraud_scores, fraud_scores = (
        np.array([row.score for row in holdout_rows if row.is_fraud == label])
        for label in (0, 1)
    )
    assert (np.sign(fraud_scores[:, None] - non_fraud_scores).mean() + 1) / 2 >= 0.8


def test_holdout_labels_do_not_leak_into_fraud_scores(spark, messy_dir):
    feed_df, ledger_df, reviews_df = Books.open(spark, messy_dir).read_all(
        FEED, LEDGER, CARD_REVIEWS
    )
    with_holdout, without_holdout = (
        dict(
            card_fraud_scores(feed_df, ledger_df, labels_df, HOLDOUT_FROM)[
                "card_id", "score"
            ].collect()
        )
        for labels_df in (
            reviews_df,
            reviews_df.filter(F.col("reviewed_on") < HOLDOUT_FROM),
        )
    )
    cards = {
        card
        for df in (feed_df, ledger_df, reviews_df)
        for (card,) in count_rows(df, "card_id")
    }
    assert set(with_holdout) == cards - {None}
    assert all(0 <= score <= 1 for score in with_holdout.values())
    assert {card: with_holdout[card] for card in without_holdout} == pytest.approx(
        without_holdout, abs=1e-9
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    error_ratio_df = estimates.merchant_takings_forecast(spark, data_dir).selectExpr(
        "sum(abs(forecast - actual)) / sum(abs(week_before - actual))"
    )
    assert error_ratio_df.head()[0] <= 0.95


def test_forecast_covers_all_known_merchants_without_data_leakage(spark, messy_dir):
    feed_df, *dimension_dfs = Books.open(spark, messy_dir).read_all(
        FEED, TERMINALS, MERCHANTS
    )
    with_future_df, without_future_df = (
        merchant_takings_forecast(df, *dimension_dfs, FORECAST_FROM).orderBy(
            "merchant_id", "trade_day"
        )
        for df in (
            feed_df,
            feed_df.filter(F.col("transaction_date").cast("date") < FORECAST_FROM),
        )
    )
    query = """
        , sales AS (
            SELECT merchant_id, transaction_date::DATE AS sold, transaction_amount AS amount
            FROM incoming JOIN owners USING (terminal_id)
        ), days AS (
            SELECT DISTINCT merchant_id, DATE '2024-01-29' + unnest(range(7))::INT AS day
            FROM sales WHERE sold < DATE '2024-01-29'
        )
        SELECT merchant_id, day, coalesce(sum(amount) FILTER (sold = day), 0) AS actual,
               coalesce(sum(amount) FILTER (sold = day - 7), 0) AS week_before
        FROM days JOIN sales USING (merchant_id) GROUP BY ALL"""
    assert count_rows(with_future_df.drop("forecast")) == count_rows(
        run_sql(messy_dir, with_tables(query))
    )
    forecasts = [row.forecast for row in with_future_df.collect()]
    assert all(math.isfinite(value) for value in forecasts)
    assert forecasts == pytest.approx(
        [row.forecast for row in without_future_df.collect()]
    )


def hourly_counts(data_dir):
    query = """
        SELECT merchant_id, hour(transaction_date) FROM stored JOIN owners USING (terminal_id)
        WHERE transaction_date IS NOT NULL"""
    counts = {}
    for (merchant_id, hour), row_count in count_rows(
        run_sql(data_dir, with_tables(query))
    ).items():
        counts.setdefault(merchant_id, np.zeros(24))[hour] = row_count
    return counts


def test_segments_are_compact_and_assign_merchants_to_nearest_centroid(spark, data_dir):
    counts = hourly_counts(data_dir)
    segmented_rows = (
        estimates.merchant_segments(spark, data_dir)
        .filter("segment IS NOT NULL")
        .collect()
    )
    profiles = np.array(
        [counts[row.merchant_id] / row.row_count for row in segmented_rows]
    )
    segment_ids, labels = np.unique(
        [row.segment for row in segmented_rows], return_inverse=True
    )
    centroids = np.array(
        [profiles[labels == index].mean(axis=0) for index in range(len(segment_ids))]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    assert set(segment_ids) <= set(range(5))
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (
        squared_distances[np.arange(len(profiles)), labels].sum()
        <= total_sum_of_squares / 2
    )


def test_segment_assignment_requires_minimum_row_count(spark, messy_dir):
    result = estimates.merchant_segments(spark, messy_dir).collect()
    assert {
        r.merchant_id: (r.row_count, r.peak_hour, r.segment is not None) for r in result
    } == {
        merchant_id: (counts.sum(), counts.argmax(), counts.sum() >= 30)
        for merchant_id, counts in hourly_counts(messy_dir).items()
    }


def test_injected_anomalies_score_highest(spark):
    rng, rows = Random(0), []
    for number in range(2_000):
        card_id = number % 40
        # Even card IDs buy coffee in the morning; odd card IDs buy dinner in the evening.
        terminal_id, hour, price = [("cafe", 8, 4), ("diner", 20, 60)][card_id % 2]
        timestamp = datetime(2024, 1, 1, hour) + timedelta(
            number // 40, minutes=rng.randrange(90)
        )
        amount = round(price * rng.uniform(0.8, 1.2), 2)
        rows.append((number, None, terminal_id, str(card_id), timestamp, None, amount))
    anomalies = {
        "amount_score": (-1, None, "cafe", "0", "2024-01-05 08:30", None, 60),
        "hour_score": (-2, None, "cafe", "2", "2024-01-05 20:30", None, 4),
        "terminal_score": (-3, None, "other cafe", "4", "2024-01-05 08:30", None, 4),
    }
    scored = unusual_transaction_scores(
        create_df(spark, LEDGER, [*rows, *anomalies.values()]),
        create_df(spark, TERMINALS, [("cafe", 1), ("other cafe", 1), ("diner", 2)]),
        create_df(spark, MERCHANTS, [(1,), (2,)]),
    ).collect()
    for score_column, anomaly in anomalies.items():
        assert (
            max(scored, key=lambda row: row[score_column]).transaction_nr == anomaly[0]
        )
    top_rows = sorted(scored, key=lambda row: row.score)[-3:]
    assert {row.transaction_nr for row in top_rows} == {-1, -2, -3}


def test_every_messy_row_has_finite_score(spark, as_if_huge, messy_dir):
    scored = estimates.unusual_transaction_scores(spark, messy_dir).toArrow()
    columns = [
        "transaction_nr",
        "card_id",
        "terminal_id",
        "transaction_date",
        "transaction_amount",
    ]
    assert count_rows(scored, *columns) == count_rows(
        Books.open(spark, messy_dir).read(LEDGER), *columns
    )
    assert all(0 <= score < math.inf for score in scored["score"].to_pylist())


@pytest.mark.parametrize(
    "query",
    [
        estimates.merchant_takings_forecast,
        estimates.merchant_segments,
        estimates.unusual_transaction_scores,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).isEmpty()


def test_single_class_labels_fall_back_to_base_rate(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, card_reviews=[(card_id, date(2024, 2, 1), 0) for card_id in "ab"]
    )
    assert count_rows(estimates.card_fraud_model(spark, data_dir), "score") == {
        (0.25,): 2
    }
