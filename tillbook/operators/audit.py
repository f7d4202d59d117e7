"""Data quality checks on payout inputs, and audit sampling of paid transactions."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.banking import (
    ACCOUNT_WIDTH,
    DAY_DIGITS,
    LODGE_REF_WIDTH,
    TITLE_WIDTH,
    is_valid_lodge_ref,
)
from tillbook.functions.dates import day_of, format_day, start_of_day, timestamp_ntz_lit
from tillbook.functions.money import to_money, total
from tillbook.functions.text import is_digits
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import RunningAggregate, with_running_totals

LATE_AFTER_DAYS = 2
SILENT_AFTER = timedelta(days=7)


def merchant_bank_details_check(
    merchants: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Report bank details that would misalign, truncate or misroute a payment record.

    Returns one row per merchant and problem, with the merchant's payout count and total paid.
    """
    account_cols = ["bank_bsb", "bank_account"]
    shared = (
        merchants.groupBy(*account_cols)
        .agg(F.expr("count(*) > 1 AS is_shared"))
        .filter("is_shared")
    )
    title = F.col("account_title")
    problems = lookup(merchants, shared, account_cols).select(
        "merchant_id",
        _explode_problems(
            bad_bsb=~is_digits(F.col("bank_bsb"), 6),
            bad_account=~is_digits(F.col("bank_account"), ACCOUNT_WIDTH),
            no_title=title.isNull(),
            long_title=F.length(title) > TITLE_WIDTH,
            odd_title=title.rlike("[^ -~]"),
            shared_account=F.col("is_shared"),
        ),
    )
    payout_totals = (
        settlements.filter("lodge_ref IS NOT NULL")
        .groupBy("merchant_id")
        .agg(F.count("*").alias("payouts"), F.sum("total_amount").alias("paid_total"))
    )
    return problems.join(payout_totals, "merchant_id", "left").withColumns(
        {
            "payouts": F.coalesce("payouts", F.lit(0)),
            "paid_total": to_money("paid_total"),
        }
    )


def lodge_ref_audit(settlements: DataFrame) -> DataFrame:
    """Report malformed, misdated, duplicate or truncated references, and truncation collisions."""
    lodge_ref = F.col("lodge_ref")
    date_prefix = F.substring(lodge_ref, 1, DAY_DIGITS)
    matches_settle_date = format_day(F.col("settle_date"), "lodge_ref").eqNullSafe(
        date_prefix
    )
    payouts = settlements.filter(lodge_ref.isNotNull()).withColumn(
        "as_sent", F.substring(lodge_ref, 1, LODGE_REF_WIDTH)
    )
    refs = payouts.groupBy("lodge_ref", "as_sent").agg(
        F.count("*").alias("settlement_rows"),
        total("total_amount").alias("total_amount"),
        F.bool_and(matches_settle_date).alias("has_its_day"),
    )
    collisions = (
        payouts.groupBy("as_sent")
        .agg(F.expr("count(DISTINCT lodge_ref) > 1 AS is_ambiguous"))
        .filter("is_ambiguous")
    )
    return lookup(refs, collisions, "as_sent", sample_from=payouts).select(
        "lodge_ref",
        _explode_problems(
            malformed=~is_valid_lodge_ref(lodge_ref),
            wrong_day=is_valid_lodge_ref(lodge_ref) & ~F.col("has_its_day"),
            repeated=F.col("settlement_rows") > 1,
            cut=F.length(lodge_ref) > LODGE_REF_WIDTH,
            clash=F.col("is_ambiguous"),
        ),
        "settlement_rows",
        "total_amount",
    )


def terminal_download_health(
    feed: DataFrame, terminals: DataFrame, as_of: date
) -> DataFrame:
    """Count late rows and rows dated after their download per terminal, and flag inactivity."""
    days_to_download = F.datediff(day_of("download_date"), day_of("transaction_date"))
    downloads = feed.groupBy("terminal_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(days_to_download >= LATE_AFTER_DAYS).alias("late_rows"),
        F.expr("count_if(download_date < transaction_date) AS early_rows"),
        F.max("download_date").alias("last_download"),
    )
    is_inactive = F.col("last_download") < timestamp_ntz_lit(
        start_of_day(as_of) - SILENT_AFTER
    )
    return (
        terminals.join(downloads, "terminal_id", "left")
        .fillna(0, ["row_count", "late_rows", "early_rows"])
        .withColumn("silent", F.coalesce(is_inactive, F.lit(True)))
    )


def audit_sample(ledger: DataFrame, interval: Decimal = Decimal(500)) -> DataFrame:
    """Return a monetary-unit sample: the paid rows containing every `interval`-th dollar."""
    if interval <= 0:
        raise ValueError("the sampling interval must be positive")
    order_by = ["lodge_ref", "transaction_nr", "transaction_amount"]
    paid = ledger.filter("lodge_ref IS NOT NULL AND transaction_amount > 0").select(
        *order_by
    )
    running = with_running_totals(
        paid, order_by, running_total=RunningAggregate("transaction_amount")
    )

    def count_points(amount: Column) -> Column:
        return F.call_function("div", amount, F.lit(interval))

    running_total = F.col("running_total")
    points = count_points(running_total) - count_points(
        running_total - F.col("transaction_amount")
    )
    with_points = running.select(
        to_money(running_total).alias("running_total"),
        *order_by,
        points.alias("points")
    )
    return with_points.filter("points > 0")


def _explode_problems(**conditions: Column) -> Column:
    """Emit one row per true condition, with its name as `problem`."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.explode(F.array_compact(names)).alias("problem")
