"""Balance checks on card histories.

An 'account' finding is a row whose opening balance is not the card's previous closing balance. A
'transaction' finding is a row whose closing balance is not its opening balance minus its amount.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_money, total
from tillbook.operators.attribution import attribute_to_merchant
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import with_previous
from tillbook.schemas import ABNORMAL_ACCOUNTS, FAILED_STATUS, MONEY, UNREADABLE_BALANCE
from tillbook.settings import CLASSIC, Rules
from tillbook.sources.tables import conform_to_schema

ACCOUNT = "account"
TRANSACTION = "transaction"

# Sort order within a card. A finding reports these same columns, plus the card id.
CARD_ORDER = [
    "transaction_date",
    "transaction_nr",
    "card_old_value",
    "transaction_amount",
    "card_new_value",
]
DETAIL_COLUMNS = [
    "transaction_nr",
    "card_id",
    "transaction_date",
    "card_old_value",
    "transaction_amount",
    "card_new_value",
]
_FINDING_KEY = ["finding", "card_id", "transaction_nr"]


def excess() -> Column:
    """Return the closing balance minus its expected value (opening balance minus amount)."""
    return F.expr("card_new_value - card_old_value + transaction_amount")


def jump() -> Column:
    """Return the opening balance minus the previous row's closing balance."""
    return F.expr("card_old_value - previous_card_new_value")


def follows_known_balance() -> Column:
    """Return whether a previous row exists and has a readable closing balance."""
    return F.col("previous_card_new_value") != UNREADABLE_BALANCE


def card_steps(
    ledger: DataFrame, *extra_cols: str, distinct: bool = False
) -> DataFrame:
    """Return the detail columns of rows with a card id, plus those of the card's previous row."""
    card_rows = ledger.filter("card_id IS NOT NULL").select(
        "card_id", *CARD_ORDER, *extra_cols
    )
    return with_previous(card_rows, ["card_id"], CARD_ORDER, distinct=distinct)


def find_anomalies(ledger: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Return both types of `finding`, with the row's detail columns and the `difference`.

    The classic rules check only rows that follow a known balance, so they skip a card's first row.
    """
    steps = card_steps(ledger)
    if rules.check_every_row:
        account_findings = _findings(steps, {ACCOUNT: jump()})
        return account_findings.unionByName(_findings(ledger, {TRANSACTION: excess()}))
    return _findings(
        steps.filter(follows_known_balance()), {ACCOUNT: jump(), TRANSACTION: excess()}
    )


def balance_discontinuities(ledger: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Return rows whose opening balance differs from the card's previous closing balance."""
    return (
        find_anomalies(ledger, rules)
        .filter(F.col("finding") == ACCOUNT)
        .drop("finding")
    )


def arithmetic_mismatches(ledger: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Return rows whose opening balance minus their amount differs from their closing balance."""
    return (
        find_anomalies(ledger, rules)
        .filter(F.col("finding") == TRANSACTION)
        .drop("finding")
    )


def enrich_anomalies(flagged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build one anomaly table row per ledger row whose transaction number is in `flagged`.

    Columns outside `DETAIL_COLUMNS` are null.
    """
    flagged_numbers = flagged.select("transaction_nr").distinct()
    details = lookup(
        ledger.select(*DETAIL_COLUMNS), flagged_numbers, "transaction_nr", "left_semi"
    )
    return conform_to_schema(details, ABNORMAL_ACCOUNTS)


def compute_finding_deltas(
    neighbours: DataFrame, new_rows: DataFrame, rules: Rules = CLASSIC
) -> DataFrame:
    """Return the findings that `new_rows` add or retract, with the net `change` in their count.

    `neighbours` holds existing rows, including those just before and after each new row. A false
    finding between two neighbours that only appear adjacent occurs both with and without the new
    rows, so it cancels out.
    """
    before = find_anomalies(neighbours, rules).withColumn("change", F.lit(-1))
    after = find_anomalies(neighbours.unionByName(new_rows), rules).withColumn(
        "change", F.lit(1)
    )
    net = (
        before.union(after)
        .groupBy(*DETAIL_COLUMNS, "finding")
        .agg(F.sum("change").alias("change"))
    )
    return net.filter("change != 0")


def changed_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the (finding, card, transaction number) keys whose counts changed."""
    return _differing_counts(
        before.selectExpr(
            *_FINDING_KEY, "1L AS count_before", "0L AS count_after"
        ).union(after.selectExpr(*_FINDING_KEY, "0L", "1L"))
    )


def changed_findings_from_deltas(before: DataFrame, deltas: DataFrame) -> DataFrame:
    """Derive `changed_findings` from `compute_finding_deltas`, counting only the affected keys."""
    key = F.struct(*_FINDING_KEY).alias("key")
    affected = lookup(
        before.select(key), deltas.select(key).distinct(), "key", "left_semi"
    )
    return _differing_counts(
        affected.selectExpr("key.*", "1L AS count_before", "1L AS count_after").union(
            deltas.selectExpr(*_FINDING_KEY, "0L", "change")
        )
    )


def flagged_payout_exposure(ledger: DataFrame) -> DataFrame:
    """Return how much of each payout comes from failed rows or rows flagged by balance checks."""
    amount = F.col("transaction_amount")
    flagged_totals = (
        card_steps(ledger, "lodge_ref")
        .filter(follows_known_balance() & ((jump() != 0) | (excess() != 0)))
        .groupBy("lodge_ref")
        .agg(F.count("*").alias("flagged_rows"), F.sum(amount).alias("flagged_total"))
    )
    has_failed = F.col("transaction_status") == FAILED_STATUS
    payout_totals = (
        ledger.filter("lodge_ref IS NOT NULL")
        .groupBy("lodge_ref")
        .agg(
            total(amount).alias("paid_total"),
            F.count_if(has_failed).alias("failed_rows"),
            total(F.when(has_failed, amount)).alias("failed_total"),
        )
    )
    return (
        payout_totals.join(flagged_totals, "lodge_ref", "left")
        .filter("flagged_rows > 0 OR failed_rows > 0")
        .select(
            "lodge_ref",
            "paid_total",
            F.coalesce("flagged_rows", F.lit(0)).alias("flagged_rows"),
            to_money("flagged_total").alias("flagged_total"),
            "failed_rows",
            "failed_total",
        )
    )


def card_break_summary(ledger: DataFrame) -> DataFrame:
    """Summarise the balance discontinuities of each card that has any.

    Rises indicate top-ups or fabricated value. Drops indicate missing transactions.
    """
    steps = card_steps(ledger, distinct=True).withColumn(
        "jump", F.when(follows_known_balance(), jump())
    )
    delta = F.col("jump")
    summary = steps.groupBy("card_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(delta > 0).alias("rises"),
        total(F.when(delta > 0, delta)).alias("rise_total"),
        F.count_if(delta < 0).alias("drops"),
        total(F.when(delta < 0, delta)).alias("drop_total"),
        F.min(F.when(delta != 0, F.col("transaction_date"))).alias("first_break"),
    )
    return summary.filter("rises + drops > 0")


def terminal_break_rates(ledger: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return the arithmetic mismatch rate of each terminal with at least one mismatch."""
    tested_rows = ledger.filter(
        F.col("terminal_id").isNotNull()
        & (F.col("card_new_value") != UNREADABLE_BALANCE)
    ).select("terminal_id", "card_id", excess().alias("excess"))
    is_mismatch = F.col("excess") != 0
    terminal_stats = tested_rows.groupBy("terminal_id").agg(
        F.count("excess").alias("tested_rows"),
        F.count_if(is_mismatch).alias("mismatches"),
        total("excess").alias("excess_total"),
        F.count_distinct(F.when(is_mismatch, F.col("card_id"))).alias("cards_affected"),
    )
    return (
        terminal_stats.filter("mismatches > 0")
        .join(terminals, "terminal_id", "left")
        .selectExpr(
            "terminal_id",
            "merchant_id",
            "tested_rows",
            "mismatches",
            "mismatches / tested_rows AS mismatch_rate",
            "excess_total",
            "cards_affected",
        )
    )


def double_charges(ledger: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find charges that repeat a recent charge's card, terminal and amount under a new number."""
    charge_key = ["card_id", "terminal_id", "transaction_amount"]
    order_by = ["transaction_date", "transaction_nr"]
    charges = (
        ledger.filter("transaction_amount > 0").select(*charge_key, *order_by).dropna()
    )
    cutoff = F.col("previous_transaction_date") + F.make_dt_interval(
        secs=F.lit(within_seconds)
    )
    return (
        with_previous(charges, charge_key, order_by, distinct=True)
        .filter(F.expr("transaction_nr != previous_transaction_nr"))
        .filter(F.col("transaction_date") <= cutoff)
        .selectExpr(
            *charge_key,
            *order_by,
            "previous_transaction_nr AS previous_nr",
            "previous_transaction_date AS previous_date",
        )
    )


def arithmetic_alerts(
    rows: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return rows with an arithmetic mismatch, along with the merchant to contact if known."""
    mismatches = rows.filter(excess() != 0).select(
        "transaction_nr",
        "card_id",
        "terminal_id",
        "transaction_date",
        excess().cast(MONEY).alias("difference"),
    )
    merchant_names = merchants.selectExpr("merchant_id", "last_name AS merchant_name")
    return attribute_to_merchant(mismatches, terminals, merchant_names, "left")


def _differing_counts(partial_counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("count_before", "count_after"))
    return (
        partial_counts.groupBy(*_FINDING_KEY)
        .agg(*sums)
        .filter("count_before != count_after")
    )


def _findings(rows: DataFrame, differences: dict[str, Column]) -> DataFrame:
    checks = [
        F.struct(
            F.lit(finding).alias("finding"), difference.cast(MONEY).alias("difference")
        )
        for finding, difference in differences.items()
    ]
    # Most rows are valid, so filter them out before exploding into one row per check.
    has_finding = F.array_contains(
        F.array(*(value != 0 for value in differences.values())), True
    )
    return (
        rows.filter(has_finding)
        .select(*DETAIL_COLUMNS, F.inline(F.array(*checks)))
        .filter("difference != 0")
        .select("finding", *DETAIL_COLUMNS, "difference")
    )
