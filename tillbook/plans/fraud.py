"""Jobs that maintain the two anomaly tables and the block list. Findings never block a payment."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_lit
from tillbook.operators import fraud
from tillbook.operators.block_list import card_block_list
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import repeated
from tillbook.plans.history import CardHistory
from tillbook.plans.loading import load_feed_in_change
from tillbook.schemas import (
    ABNORMAL_ACCOUNTS,
    ABNORMAL_TRANSACTIONS,
    BIGINT,
    CARD_REVIEWS,
    FEED,
    LEDGER,
    MONEY,
    TEXT,
    TIME,
    Table,
    build_schema,
)
from tillbook.session import run_concurrently
from tillbook.settings import CLASSIC, Rules
from tillbook.sources.books import Books, Change
from tillbook.sources.scratch import materialise
from tillbook.sources.tables import conform_to_schema, scan_table

LEDGER_HISTORY = CardHistory("ledger_history", fraud.CARD_ORDER)
# Deltas from the latest incremental check. A negative `change` retracts a finding.
FINDING_REVISIONS = Table(
    "finding_revisions",
    build_schema(
        [LEDGER.schema[name] for name in fraud.DETAIL_COLUMNS],
        finding=TEXT,
        change=BIGINT,
    ),
)
BLOCK_LIST = Table(
    "block_list",
    build_schema(
        card_id=TEXT, reason=TEXT, listed_at=TIME, later_sales=BIGINT, later_total=MONEY
    ),
    sort_by=("card_id",),
)

_TABLES_BY_FINDING = {
    fraud.ACCOUNT: ABNORMAL_ACCOUNTS,
    fraud.TRANSACTION: ABNORMAL_TRANSACTIONS,
}


def run_fraud_report(
    books: Books, rules: Rules = CLASSIC, keep_history: bool = False
) -> DataFrame:
    """Check every card's full history, overwrite both anomaly tables and return the findings.

    With `keep_history`, ledger rows are also written to a history table partitioned by day, so
    later checks can run incrementally. Once that table exists, it is always maintained.
    """
    with books.change() as change:
        _run_full_check(change, rules, keep_history or books.has(LEDGER_HISTORY.rows))
    return read_findings(books)


def store_findings(books: Books, findings: DataFrame) -> None:
    """Overwrite both anomaly tables with `findings`, which must cover the whole ledger."""
    with books.change() as change:
        _replace_findings(change, findings)


def read_findings(books: Books) -> DataFrame:
    """Return the union of both anomaly tables, with each row's type in the `finding` column."""
    finding_dfs = (
        books.read(table).select(F.lit(finding).alias("finding"), *fraud.DETAIL_COLUMNS)
        for finding, table in _TABLES_BY_FINDING.items()
    )
    return reduce(DataFrame.unionByName, finding_dfs)


def refresh_findings(books: Books, rules: Rules = CLASSIC) -> None:
    """Refresh the findings incrementally from the card history, falling back to a full check."""
    with books.change() as change:
        if _run_incremental_check(change, rules) is None:
            _run_full_check(change, rules, books.has(LEDGER_HISTORY.rows))


def load_and_update_findings(books: Books, rules: Rules = CLASSIC) -> DataFrame:
    """Load the feed, update the findings and return those that changed.

    Ledger metadata tracks the loads that haven't been checked yet. Their rows are compared with
    adjacent rows in the card history. Only partitions containing an adjacent row are read, and
    only files with a retracted finding are rewritten. If there is no history yet, the ledger or
    findings changed in any other way, or the rules differ, the whole ledger is checked and the
    history is rebuilt instead. The load and the findings are committed atomically.
    """
    previous_findings = read_findings(books)
    with books.change() as change:
        load_feed_in_change(change, rules)
        if (revisions := _run_incremental_check(change, rules)) is None:
            _run_full_check(change, rules, keep_history=True)
    if revisions is None:
        return fraud.changed_findings(previous_findings, read_findings(books))
    return fraud.changed_findings_from_deltas(previous_findings, revisions)


def publish_block_list(books: Books) -> DataFrame:
    """Overwrite `BLOCK_LIST` with the cards terminals must decline, excluding cleared cards."""
    with books.change() as change:
        blocked_cards = card_block_list(*books.read_all(LEDGER, FEED, CARD_REVIEWS))
        return change.replace(BLOCK_LIST, blocked_cards)


def _run_full_check(change: Change, rules: Rules, keep_history: bool) -> None:
    ledger = change.draft.read(LEDGER)
    findings = fraud.find_anomalies(ledger, rules)
    if not keep_history:
        _replace_findings(change, findings)
        return
    run_concurrently(
        change.draft.spark,
        lambda: _replace_findings(
            change, _partition_by_date(materialise(findings, "findings"))
        ),
        lambda: LEDGER_HISTORY.restart(change, ledger),
    )
    _mark_up_to_date(change, rules)


def _run_incremental_check(change: Change, rules: Rules) -> DataFrame | None:
    """Update the findings for new loads. Return the deltas, or `None` if a full check is needed."""
    books = change.draft
    unchecked_loads = books.notes(LEDGER).get("unchecked_loads")
    previous_modes = {
        books.notes(table).get("check_every_row")
        for table in _TABLES_BY_FINDING.values()
    }
    has_valid_history = unchecked_loads is not None and books.has(LEDGER_HISTORY.rows)
    if not has_valid_history or previous_modes != {rules.check_every_row}:
        return None
    new_rows = scan_table(books.spark, LEDGER, *unchecked_loads).select(
        *LEDGER_HISTORY.columns
    )
    neighbours = materialise(LEDGER_HISTORY.extend(change, new_rows), "neighbours")
    revisions = change.replace(
        FINDING_REVISIONS, fraud.compute_finding_deltas(neighbours, new_rows, rules)
    )
    run_concurrently(
        books.spark,
        *(
            partial(_apply_revisions, change, revisions, finding)
            for finding in _TABLES_BY_FINDING
        ),
    )
    _mark_up_to_date(change, rules)
    return revisions


def _apply_revisions(change: Change, revisions: DataFrame, finding: str) -> None:
    """Apply the inserts and retractions for one finding type."""
    table = _TABLES_BY_FINDING[finding]
    deltas = revisions.filter(F.col("finding") == finding).drop("finding")
    details = F.struct(*fraud.DETAIL_COLUMNS)
    transaction_date = F.col("transaction_date")
    retractions = deltas.filter("change < 0")
    retraction_count, earliest_ts = retractions.agg(
        F.count("*"), F.min(transaction_date)
    ).head()

    def find_retracted_rows(rows: DataFrame) -> DataFrame:
        candidates = rows.filter(
            transaction_date.isNull()
            | (transaction_date >= timestamp_ntz_lit(earliest_ts))
        )
        retracted_keys = retractions.select(details.alias("details"))
        return lookup(
            candidates.withColumn("details", details),
            retracted_keys,
            "details",
            "left_semi",
        )

    if retraction_count:
        existing_rows = change.withdraw_files(table, find_retracted_rows)
        deltas = deltas.union(existing_rows.select(*fraud.DETAIL_COLUMNS, F.lit(1)))
    net_counts = deltas.groupBy(*fraud.DETAIL_COLUMNS).agg(
        F.sum("change").alias("copies")
    )
    change.append(table, repeated(_partition_by_date(net_counts), "copies"))


def _partition_by_date(findings: DataFrame) -> DataFrame:
    """Range-partition by date to limit file rewrites: late rows mostly retract recent findings."""
    return findings.repartitionByRange("transaction_date")


def _replace_findings(change: Change, findings: DataFrame) -> None:
    is_account = F.col("finding") == fraud.ACCOUNT
    rows = findings.select(*fraud.DETAIL_COLUMNS, is_account.alias("is_account"))
    change.split(
        conform_to_schema(rows, LEDGER, "is_account"),
        "is_account",
        ABNORMAL_ACCOUNTS,
        ABNORMAL_TRANSACTIONS,
    )


def _mark_up_to_date(change: Change, rules: Rules) -> None:
    """Mark history and findings as in sync with the ledger. Other writes to them reset this."""
    change.note(LEDGER, unchecked_loads=[])
    for table in _TABLES_BY_FINDING.values():
        change.note(table, check_every_row=rules.check_every_row)
