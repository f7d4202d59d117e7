"""Queries for job runs, the audit log and table maintenance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import runs
from tillbook.operators.payouts import control_totals, settlement_days, settlements_on
from tillbook.plans import housekeeping
from tillbook.queries.defaults import SETTLED_DAY
from tillbook.schemas import AUDIT_LOG, FEED, LEDGER, RUNS, SETTLEMENTS, Table
from tillbook.sources.books import Books


def scan_table(spark: SparkSession, data_dir: str, table: Table = FEED) -> DataFrame:
    """Read a table using its declared schema."""
    return Books.open(spark, data_dir).read(table)


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what truncating the job-owned tables would delete and the counters it would retain."""
    return housekeeping.reset_tables(Books.open(spark, data_dir).fork())


def ledger_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ledger partitioned by settlement date and return each partition's size."""
    return housekeeping.archive_ledger(Books.open(spark, data_dir).fork())


def successful_runs_on(
    spark: SparkSession, data_dir: str, day: date = SETTLED_DAY
) -> DataFrame:
    """Return a day's payout totals and count of successful runs, which block further settlement."""
    run_history, settlements = Books.open(spark, data_dir).read_all(RUNS, SETTLEMENTS)
    totals = control_totals(
        settlements_on(settlements, day), settlement_days(settlements, day)
    )
    success_count = runs.successful_runs_on(run_history, day).agg(F.count("*"))
    return totals.withColumn("successful_runs", success_count.scalar())


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run and the number of rows downloaded since it ended."""
    return runs.latest_run(*Books.open(spark, data_dir).read_all(RUNS, FEED))


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize settlement runs and payouts by day, including unfinished runs and missed days."""
    return runs.run_calendar(
        *Books.open(spark, data_dir).read_all(RUNS, SETTLEMENTS, LEDGER)
    )


def audit_log_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each audit log entry to the run that was active when it was logged."""
    return runs.audit_log_by_run(*Books.open(spark, data_dir).read_all(AUDIT_LOG, RUNS))
