"""Sessionise each terminal's failed transactions into fault episodes, split at long gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.schemas import FAILED_STATUS

MAX_PAUSE_MINUTES = 30


def failures_as_episodes(feed: DataFrame) -> DataFrame:
    """Convert each failed row with a terminal and a timestamp into a single-row episode."""
    failed = feed.filter(F.col("transaction_status") == FAILED_STATUS)
    return failed.dropna(subset=["terminal_id", "transaction_date"]).selectExpr(
        "terminal_id",
        "transaction_date AS first_error",
        "transaction_date AS last_error",
        "1L AS error_rows",
        "transaction_amount AS error_total",
    )


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge a terminal's episodes that overlap or are at most `MAX_PAUSE_MINUTES` apart.

    Episodes that start in the same time bucket of that length always merge, so they are
    pre-aggregated before any shuffle. This limits the window to 48 rows per terminal and day, even
    for a terminal that fails continuously.
    """
    time_bucket = F.expr(
        f"timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', first_error) DIV {MAX_PAUSE_MINUTES}"
    )
    bucketed = _aggregate_episodes(episodes, time_bucket)

    window = Window.partitionBy("terminal_id").orderBy("first_error")
    previous_end = F.max("last_error").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = F.col("first_error") > previous_end + max_pause_interval()
    numbered = bucketed.withColumn("after_pause", is_new_episode).withColumn(
        "episode", F.count_if("after_pause").over(window)
    )
    return _aggregate_episodes(numbered, F.col("episode"))


def max_pause_interval() -> Column:
    """Return `MAX_PAUSE_MINUTES` as an interval."""
    return F.expr(f"INTERVAL {MAX_PAUSE_MINUTES} MINUTES")


def _aggregate_episodes(episodes: DataFrame, group_key: Column) -> DataFrame:
    return (
        episodes.groupBy("terminal_id", group_key.alias("_group"))
        .agg(
            F.min("first_error").alias("first_error"),
            F.max("last_error").alias("last_error"),
            F.sum("error_rows").alias("error_rows"),
            total("error_total").alias("error_total"),
        )
        .drop("_group")
    )
