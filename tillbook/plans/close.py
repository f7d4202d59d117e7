"""The end-of-day close, which runs the full daily pipeline as one job."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.plans.banking import daily_banking_summary, prepare_documents
from tillbook.plans.fraud import refresh_findings
from tillbook.plans.loading import load_feed_in_change
from tillbook.plans.runs import begin_run
from tillbook.plans.settlement import Paid, complete_run
from tillbook.schemas import BIGINT, DATE, MONEY, build_schema
from tillbook.session import run_concurrently
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.books import Books

# Checkpoint key for the metrics of completed stages, each committed with that stage's output.
_UNFINISHED_CLOSE = "unfinished_close"

_FIGURES = build_schema(
    day=DATE,
    loaded_rows=BIGINT,
    payouts=BIGINT,
    stamped_rows=BIGINT,
    paid_total=MONEY,
    open_rows=BIGINT,
    open_total=MONEY,
)


def end_of_day_close(
    books: Books, run_ts: datetime, out_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the feed, settle, write the bank file and report, and refresh the fraud findings.

    Returns one row of control metrics. After an interruption, a rerun on the same day resumes from
    the checkpoint and returns metrics for the whole close. A rerun on another day first writes
    the interrupted day's documents, so that no booked payout is left without a bank file.
    """
    day, metrics = run_ts.date(), books.mark(_UNFINISHED_CLOSE)
    if metrics and metrics["day"] != day.isoformat():
        daily_banking_summary(
            books, out_dir, day, date.fromisoformat(metrics["day"]), settings
        )
        metrics = None
    if not metrics:
        with books.change() as change:
            loaded = load_feed_in_change(change, settings.rules)
            metrics = {"day": day.isoformat(), "loaded_rows": loaded.count()}
            change.mark(_UNFINISHED_CLOSE, metrics)
    if "payouts" not in metrics:
        run = begin_run(books, run_ts)
        with books.change() as change:
            paid = complete_run(change, run, settings.rules)
            metrics = metrics | _settlement_figures(paid, change.draft.open_ledger())
            change.mark(_UNFINISHED_CLOSE, metrics)

    documents = prepare_documents(books, day, settings)
    run_concurrently(
        books.spark,
        lambda: documents.write(out_dir, day),
        lambda: refresh_findings(books, settings.rules),
    )
    with books.change() as change:
        change.mark(_UNFINISHED_CLOSE, None)

    metric_columns = (
        F.lit(metrics[field.name]).cast(field.dataType).alias(field.name)
        for field in _FIGURES
    )
    report = documents.payouts.select(
        *metric_columns, F.count("*").alias("bank_details")
    )
    return report.withColumnRenamed("day", "settle_date")


def _settlement_figures(paid: Paid, unsettled: DataFrame) -> dict[str, str]:
    amount = F.col("transaction_amount")
    kind = F.col("kind")
    tagged_amounts = (
        paid.stamped.select(F.lit("stamped").alias("kind"), amount)
        .union(unsettled.select(F.lit("open"), amount))
        .union(paid.settlements.select(F.lit("payout"), "total_amount"))
    )
    metrics = tagged_amounts.agg(
        F.count_if(kind == "payout").alias("payouts"),
        F.count_if(kind == "stamped").alias("stamped_rows"),
        total(F.when(kind == "stamped", amount)).alias("paid_total"),
        F.count_if(kind == "open").alias("open_rows"),
        total(F.when(kind == "open", amount)).alias("open_total"),
    )
    return {name: str(value) for name, value in metrics.head().asDict().items()}
