"""Queries over settlement runs and their audit log messages."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of, timestamp_ntz_lit, within_days
from tillbook.functions.money import to_money
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import with_row_numbers

# Run outcomes and their associated remarks.
SUCCESS = "SUCCESS"
FAIL = "FAIL"
REMARK_SETTLED = "Successfully Settled"
REMARK_REFUSED = "Already settled earlier today"
REMARK_UNFINISHED = "Run not completed"

MESSAGE_WIDTH = 100


def successful_runs_on(
    runs: DataFrame, day: date, last_day: date | None = None
) -> DataFrame:
    """Return the successful runs that ended on `day`, or from `day` through `last_day`.

    A successful run blocks further runs on the same day.
    """
    return runs.filter(succeeded_on(day, last_day))


def succeeded_on(day: date, last_day: date | None = None) -> Column:
    """Return the filter predicate used by `successful_runs_on`."""
    return (F.col("outcome") == SUCCESS) & within_days("run_end", day, last_day or day)


def latest_run(runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the highest run id, the latest end time and the count of feed rows downloaded since."""
    last_run_id, last_run_end = runs.agg(F.max("run_id"), F.max("run_end")).head()
    if last_run_end is not None:
        feed = feed.filter(F.col("download_date") > timestamp_ntz_lit(last_run_end))
    return feed.agg(
        F.lit(last_run_id).cast("bigint").alias("last_run_id"),
        timestamp_ntz_lit(last_run_end).alias("last_run_end"),
        F.count("download_date").alias("rows_since"),
    )


def run_calendar(
    runs: DataFrame, settlements: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return run, payout and download metrics for every day from the first run start to the last."""
    start_day = day_of("run_start")
    calendar = runs.agg(
        F.explode(F.sequence(F.min(start_day), F.max(start_day))).alias("run_day")
    )
    daily_metrics = (
        runs.groupBy(start_day.alias("run_day")).agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("run_end").isNull()).alias("unfinished"),
        ),
        runs.groupBy(day_of("run_end").alias("run_day")).agg(
            F.count_if(F.col("outcome") == SUCCESS).alias("successes")
        ),
        settlements.groupBy(F.col("settle_date").alias("run_day")).agg(
            F.count("*").alias("payouts"), F.sum("total_amount").alias("paid_total")
        ),
        ledger.groupBy(day_of("download_date").alias("run_day")).agg(
            F.count("*").alias("downloaded_rows")
        ),
    )
    for metrics in daily_metrics:
        calendar = calendar.join(metrics, "run_day", "left")
    count_columns = [
        "attempts",
        "unfinished",
        "successes",
        "payouts",
        "downloaded_rows",
    ]
    return calendar.withColumn("paid_total", to_money("paid_total")).fillna(
        0, count_columns
    )


def audit_log_by_run(audit_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Match each message to the active run: the latest one started, unless it had already ended.

    Each run is exploded over the days from its start to the next run's start, so an equi-join on
    day gives each message only a few candidate runs. Messages logged after the last run started
    use that run's start day as their join key.
    """
    run_window = Window.orderBy("run_start", "run_id")
    intervals = runs.withColumn("next_start", F.lead("run_start").over(run_window))
    days = F.sequence(
        day_of("run_start"), F.coalesce(day_of("next_start"), day_of("run_start"))
    )
    interval = F.struct("run_start", "next_start", "run_end", "run_id", "outcome")
    intervals_by_day = (
        intervals.select(F.explode(days).alias("day"), interval.alias("turn"))
        .groupBy("day")
        .agg(F.collect_list("turn").alias("turns"))
    )

    logged_at = F.col("log_date")
    last_start_day = runs.agg(F.max(day_of("run_start"))).scalar()
    messages = audit_log.withColumn("day", F.least(day_of("log_date"), last_start_day))
    matching_runs = F.filter(
        "turns",
        lambda run: (run.run_start <= logged_at)
        & (run.next_start.isNull() | (logged_at < run.next_start))
        & (run.run_end.isNull() | (logged_at <= run.run_end)),
    )
    return (
        lookup(messages, intervals_by_day, "day")
        .withColumn("owner", F.get(matching_runs, 0))
        .select(*audit_log.columns, "owner.run_id", "owner.outcome")
    )


def log_entries(messages: DataFrame, last_id: int, logged_at: datetime) -> DataFrame:
    """Build audit log rows from truncated `messages`, numbered after `last_id` in text order."""
    truncated = messages.select(
        F.substring("message", 1, MESSAGE_WIDTH).alias("message")
    )
    return with_row_numbers(truncated, ["message"], "_position").select(
        (F.col("_position") + last_id).alias("log_id"),
        timestamp_ntz_lit(logged_at).alias("log_date"),
        "message",
    )
