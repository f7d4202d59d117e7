"""Select and deduplicate feed rows to load into the ledger, and run data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import is_digits
from tillbook.operators.joins import fits_broadcast, lookup
from tillbook.operators.number_sets import build_number_bitmap, with_membership
from tillbook.operators.ordered import with_previous
from tillbook.schemas import FEED
from tillbook.sources.scratch import materialise

# Ledger constraints: the maximum length of each text column, and the required columns.
TEXT_LIMITS = {
    "terminal_id": 10,
    "card_id": 17,
    "transaction_status": 1,
    "error_code": 25,
}
REQUIRED_COLUMNS = (
    "download_date",
    "terminal_id",
    "card_id",
    "transaction_date",
    "card_old_value",
    "transaction_amount",
    "card_new_value",
)


def with_loaded_flag(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `is_loaded`: whether the transaction number is in the ledger. Nulls never match.

    A small ledger's numbers are broadcast. The large-ledger path relies on numbers being assigned
    on arrival: nearly every feed number up to the ledger's high-water mark is already loaded. The
    exceptions are found from the two number columns alone, with Parquet predicate pushdown
    skipping history outside the feed's number range. Feed rows are shuffled only if there are too
    many exceptions to broadcast.
    """
    loaded_bitmap = build_number_bitmap(ledger)
    if fits_broadcast(loaded_bitmap):
        return with_membership(feed, loaded_bitmap, "is_loaded")

    number = F.col("transaction_nr")
    feed_range = map(F.lit, feed.agg(F.min(number), F.max(number)).head())
    overlap = ledger.filter(number.between(*feed_range))
    if (high_water_mark := overlap.agg(F.max(number)).head()[0]) is None:
        return feed.withColumn("is_loaded", F.lit(False))
    missing_bitmap = build_number_bitmap(
        feed.filter(number <= high_water_mark), without=overlap
    )
    is_loaded = number.isNotNull() & (number <= high_water_mark) & ~F.col("_was_missed")
    flagged = with_membership(
        feed, materialise(missing_bitmap, "missed-numbers"), "_was_missed"
    )
    return flagged.select(*feed.columns, is_loaded.alias("is_loaded"))


def new_transactions(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return feed rows whose transaction number is null or not in the ledger, duplicates included."""
    return with_loaded_flag(feed, ledger).filter("NOT is_loaded").drop("is_loaded")


def repeated_numbers(rows: DataFrame) -> DataFrame:
    """Return duplicated transaction numbers, materialised so joins get an accurate size estimate."""
    counts = rows.filter("transaction_nr IS NOT NULL").groupBy("transaction_nr").count()
    return materialise(counts.filter("count > 1").drop("count"), "repeated-numbers")


def with_disposition(new_rows: DataFrame) -> DataFrame:
    """Add `disposition`: 'loaded' for the first row of each number, else 'repeat' or 'no_number'.

    Rows are ranked by earliest download, with ties broken by the other columns in schema order.
    Only rows with a duplicated number are sorted.
    """
    rows = new_rows.select(*FEED.columns)
    duplicate_keys = repeated_numbers(new_rows)
    duplicates = materialise(
        lookup(rows, duplicate_keys, "transaction_nr", "left_semi"), "repeats"
    )
    ranked = with_previous(
        duplicates, ["transaction_nr"], ["download_date"]
    ).selectExpr(*FEED.columns, "IF(is_first, 'loaded', 'repeat') AS disposition")
    unique_rows = lookup(
        rows, duplicate_keys, "transaction_nr", "left_anti"
    ).selectExpr(
        *FEED.columns,
        "IF(transaction_nr IS NULL, 'no_number', 'loaded') AS disposition",
    )
    return unique_rows.unionByName(ranked)


def deduplicate_by_number(rows: DataFrame, order_by: list[str]) -> DataFrame:
    """Keep the first row per transaction number by `order_by`, then the other columns, nulls last.

    Rows with a unique number are not sorted. `rows` is read more than once, so it should be a
    scan or a materialised DataFrame.
    """
    duplicate_keys = repeated_numbers(rows).withColumn("_is_repeated", F.lit(True))
    flagged = lookup(rows, duplicate_keys, "transaction_nr")
    is_unique = F.expr("transaction_nr IS NOT NULL AND _is_repeated IS NULL")
    unique_rows = flagged.filter(is_unique)
    duplicates = flagged.filter(~is_unique)

    sort_cols = [
        *order_by,
        *(name for name in rows.columns if name not in {"transaction_nr", *order_by}),
    ]
    sort_key = ", ".join(f"{name} IS NULL, {name}" for name in sort_cols)
    deduped = duplicates.groupBy("transaction_nr").agg(
        F.expr(f"min(struct({sort_key})) AS _first")
    )
    deduped = deduped.select("transaction_nr", "_first.*")
    return unique_rows.select(*rows.columns).unionByName(deduped.select(*rows.columns))


def with_rule_violations(feed: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add `broken_rules`, the names of all data quality rules that a feed row violates."""
    duplicate_keys = repeated_numbers(feed).withColumn("_is_repeated", F.lit(True))
    known_terminals = terminals.select("terminal_id", F.lit(True).alias("_is_known"))
    rows = lookup(feed, duplicate_keys, "transaction_nr")
    rows = lookup(rows, known_terminals, "terminal_id", sample_from=feed)
    names = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in _quality_rules().items())
    )
    violations = F.when(F.col("_names") == "", F.array()).otherwise(
        F.split("_names", ",")
    )
    checked = rows.withColumn("_names", names)
    return checked.select(*feed.columns, violations.alias("broken_rules"))


def count_rule_violations(checked: DataFrame) -> DataFrame:
    """Count the rows that violate each quality rule. 'any' counts rows violating at least one."""
    conditions = {
        name: F.array_contains("broken_rules", name) for name in _quality_rules()
    }
    conditions["any"] = F.size("broken_rules") > 0
    totals = checked.agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )
    return totals.unpivot([], list(conditions), "rule_name", "bad_rows")


def _quality_rules() -> dict[str, Column]:
    card_id = F.col("card_id")
    return {
        "no_number": F.expr("transaction_nr IS NULL"),
        "repeated_number": F.col("_is_repeated"),
        "missing_value": F.expr(
            " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
        ),
        "too_long": F.expr(
            " OR ".join(
                f"length({name}) > {limit}" for name, limit in TEXT_LIMITS.items()
            )
        ),
        "unknown_terminal": F.expr("terminal_id IS NOT NULL AND _is_known IS NULL"),
        "bad_card": card_id.isNotNull() & ~is_digits(card_id, TEXT_LIMITS["card_id"]),
        "dated_after_download": F.expr("transaction_date > download_date"),
    }
