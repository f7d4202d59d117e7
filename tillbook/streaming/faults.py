"""Incrementally sessionise failed transactions into fault episodes per terminal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.episodes import (
    max_pause_interval,
    merge_episodes,
    failures_as_episodes,
)
from tillbook.schemas import BIGINT, MONEY, TEXT, TIME, Table, build_schema
from tillbook.sources.books import Books, Change
from tillbook.sources.scratch import materialise
from tillbook.streaming.feed import start_stream

FAULT_EPISODES = Table(
    "fault_episodes",
    build_schema(
        terminal_id=TEXT,
        first_error=TIME,
        last_error=TIME,
        error_rows=BIGINT,
        error_total=MONEY,
    ),
    key=("terminal_id", "first_error"),
)


def stream_terminal_errors(
    books: Books, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start or extend an episode for each failed transaction. A late row can merge two episodes."""
    return start_stream(
        books, "terminal_errors", failures_as_episodes(feed), _upsert_episodes, interval
    )


def _upsert_episodes(change: Change, failures_df: DataFrame) -> None:
    if not change.draft.has(FAULT_EPISODES):
        change.upsert(FAULT_EPISODES, merge_episodes(failures_df))
        return

    incoming_df = materialise(merge_episodes(failures_df), "episodes")
    lookback_df = incoming_df.groupBy("terminal_id").agg(
        (F.min("first_error") - max_pause_interval()).alias("reach")
    )
    existing_df = (
        change.draft.read_matching(FAULT_EPISODES, lookback_df.select("terminal_id"))
        .join(lookback_df, "terminal_id")
        .filter("last_error >= reach")
        .drop("reach")
    )
    merged_df = materialise(
        merge_episodes(existing_df.unionByName(incoming_df)), "episodes"
    )
    superseded_df = existing_df.join(merged_df, list(FAULT_EPISODES.key), "left_anti")
    updates_df = merged_df.unionByName(
        superseded_df.withColumn("is_absorbed", F.lit(True)), allowMissingColumns=True
    )
    change.upsert(FAULT_EPISODES, updates_df, withdrawn="is_absorbed")
