"""Streaming alerts for balance arithmetic errors and balance discontinuities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators import fraud
from tillbook.operators.ordered import with_previous
from tillbook.plans.history import CardHistory
from tillbook.schemas import (
    BIGINT,
    MERCHANTS,
    MONEY,
    TERMINALS,
    TEXT,
    TIME,
    Table,
    build_schema,
)
from tillbook.sources.books import Books, Change
from tillbook.sources.scratch import materialise
from tillbook.streaming.feed import start_stream

ARITHMETIC_ALERTS = Table(
    "arithmetic_alerts",
    build_schema(
        transaction_nr=BIGINT,
        card_id=TEXT,
        terminal_id=TEXT,
        transaction_date=TIME,
        difference=MONEY,
        merchant_id=BIGINT,
        merchant_name=TEXT,
    ),
)
MOVEMENTS = CardHistory(
    "card_movements",
    ["transaction_date", "transaction_nr", "card_old_value", "card_new_value"],
)
BALANCE_ALERTS = Table(
    "balance_alerts",
    build_schema(
        [MOVEMENTS.rows.schema[name] for name in MOVEMENTS.columns],
        previous_value=MONEY,
    ),
    key=tuple(MOVEMENTS.columns),
)


def stream_arithmetic_alerts(
    books: Books, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append an alert for every incoming row that fails the balance arithmetic check."""
    mismatches = feed.filter(fraud.excess() != 0)
    return start_stream(
        books, "arithmetic_alerts", mismatches, _append_alerts, interval
    )


def stream_balance_breaks(
    books: Books, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain alerts for rows whose opening balance differs from the card's previous balance.

    Late rows are inserted in event-time order, and retract or update the next row's alert.
    History is stored by day. A late row reads at most three days, and in-order rows read none.
    """
    movements_df = feed.select(*MOVEMENTS.columns).dropna(
        subset=["card_id", "transaction_date", "transaction_nr"]
    )
    return start_stream(
        books, "balance_breaks", movements_df, _upsert_balance_alerts, interval
    )


def _append_alerts(change: Change, mismatches: DataFrame) -> None:
    dimension_dfs = change.draft.read_all(TERMINALS, MERCHANTS)
    change.append(
        ARITHMETIC_ALERTS, fraud.arithmetic_alerts(mismatches, *dimension_dfs)
    )


def _upsert_balance_alerts(change: Change, movements_df: DataFrame) -> None:
    incoming_df = materialise(movements_df, "arrivals")
    adjacent_df = materialise(MOVEMENTS.extend(change, incoming_df), "neighbours")
    updates_df = (
        _find_balance_discontinuities(adjacent_df)
        .withColumnRenamed("previous_value", "alerted_value")
        .unionByName(
            _find_balance_discontinuities(adjacent_df.union(incoming_df)),
            allowMissingColumns=True,
        )
        .groupBy(*BALANCE_ALERTS.key)
        .agg(*(F.max(name).alias(name) for name in ("previous_value", "alerted_value")))
        .filter("NOT previous_value <=> alerted_value")
        .selectExpr(*BALANCE_ALERTS.columns, "previous_value IS NULL AS is_explained")
    )
    change.upsert(BALANCE_ALERTS, updates_df, withdrawn="is_explained")


def _find_balance_discontinuities(movements_df: DataFrame) -> DataFrame:
    return (
        with_previous(movements_df, ["card_id"], MOVEMENTS.order, distinct=True)
        .filter(fraud.follows_known_balance() & (fraud.jump() != 0))
        .selectExpr(*MOVEMENTS.columns, "previous_card_new_value AS previous_value")
    )
