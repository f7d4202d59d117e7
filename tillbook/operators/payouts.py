"""Payouts by settlement day, used to build the bank file and the report."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import MasterDataError
from tillbook.functions.banking import format_account
from tillbook.functions.money import total
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import with_row_numbers
from tillbook.settings import CLASSIC, Rules


class Account(NamedTuple):
    """The name, branch code and number of a bank account, as column expressions."""

    title: Column
    bsb: Column
    number: Column


def settlements_on(settlements: DataFrame, day: date | None) -> DataFrame:
    """Return the settlements for `day` (all days if `None`), excluding undated pending ones."""
    settle_date = F.col("settle_date")
    return settlements.filter(
        settle_date.isNotNull() if day is None else settle_date == day
    )


def payouts_on(
    settlements: DataFrame, merchants: DataFrame, day: date | None
) -> DataFrame:
    """Join the settlements for `day`, or all days, to current merchant names and bank details."""
    return lookup(settlements_on(settlements, day), merchants, "merchant_id", "inner")


def payout_details(
    settlements: DataFrame,
    merchants: DataFrame,
    day: date | None = None,
    rules: Rules = CLASSIC,
) -> DataFrame:
    """Return payouts with their destination account, flagging merchants that were since renamed."""
    return payouts_on(settlements, merchants, day).select(
        "settle_date",
        "merchant_id",
        "lodge_ref",
        "total_amount",
        "last_name",
        "account_title",
        format_account(F.col("bank_bsb"), F.col("bank_account"), rules).alias(
            "account"
        ),
        F.expr("NOT merchant_name <=> last_name AS name_changed"),
    )


def in_document_order(payouts: DataFrame) -> DataFrame:
    """Add each payout's `position` within its day, ordered by merchant, reference and amount."""
    order_by = ["merchant_id", "lodge_ref", "total_amount"]
    return with_row_numbers(payouts, order_by, "position", per=["settle_date"])


def settlement_days(settlements: DataFrame, day: date | None) -> DataFrame:
    """Return every distinct `settle_date`, or just `day` if given, even with no settlements."""
    if day is None:
        return settlements_on(settlements, None).select("settle_date").distinct()
    return settlements.sparkSession.range(0, 1, 1, 1).select(
        F.lit(day).alias("settle_date")
    )


def control_totals(payouts: DataFrame, days: DataFrame) -> DataFrame:
    """Compute the payout count and total per day. Both are 0 for `days` with no payouts."""
    flagged = payouts.select(
        "settle_date", "total_amount", F.lit(True).alias("_is_payout")
    )
    return (
        flagged.unionByName(days, allowMissingColumns=True)
        .groupBy("settle_date")
        .agg(
            F.count("_is_payout").alias("payouts"),
            total("total_amount").alias("total_amount"),
        )
    )


def organisation_account(organisation: DataFrame) -> Account:
    """Return the payer's account details. `organisation` must have exactly one row."""
    accounts = organisation.select("account_title", "bank_bsb", "bank_account").take(2)
    if len(accounts) != 1:
        raise MasterDataError("the organisation table must have exactly one row")
    return Account(*(F.lit(value).cast("string") for value in accounts[0]))
