"""Jobs that ingest the downloaded feed."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.functions.dates import parse_day
from tillbook.operators import ingest, takings
from tillbook.operators.joins import null_safe_anti_join
from tillbook.schemas import (
    FEED,
    LEDGER,
    LOAD_QUARANTINE,
    MERCHANTS,
    TERMINALS,
    TEXT,
    Table,
    build_schema,
)
from tillbook.settings import CLASSIC, Rules
from tillbook.sources.books import Books, Change

# Rows loaded by the latest backfill, staged for the next incremental fraud check.
CAUGHT_UP = Table("caught_up", LEDGER.schema)
CLEAN_FEED = Table("clean_feed", FEED.schema)
FEED_QUARANTINE = Table(
    "feed_quarantine", build_schema(FEED.schema, broken_rules=ArrayType(TEXT))
)


def load_feed(books: Books, rules: Rules = CLASSIC) -> DataFrame:
    """Append new feed rows to the ledger as unsettled and return them. Stored rows don't change."""
    with books.change() as change:
        return load_feed_in_change(change, rules)


def merchant_day_summary(
    books: Books, day_text: str, rules: Rules = CLASSIC
) -> DataFrame:
    """Load the feed, then return each active merchant's takings for a day such as `04-Apr-2018`."""
    day = parse_day(day_text)
    load_feed(books, rules)
    return takings.active_merchant_totals(
        *books.read_all(FEED, LEDGER, TERMINALS, MERCHANTS), day
    )


def load_feed_in_change(change: Change, rules: Rules) -> DataFrame:
    """Load the feed like `load_feed`, but within an existing change."""
    new_rows = ingest.new_transactions(*change.draft.read_all(FEED, LEDGER))
    return append_new_transactions(change, new_rows, rules)


def append_new_transactions(
    change: Change, new_rows: DataFrame, rules: Rules
) -> DataFrame:
    """Append rows whose transaction numbers are known to be new, and return them as stored."""
    if rules.load_once:
        new_rows = deduplicate_and_quarantine(change, new_rows)
    unchecked_loads = change.draft.notes(LEDGER).get("unchecked_loads")
    stored_rows = change.append_unsettled(new_rows)
    if unchecked_loads is not None:
        record_unchecked_loads(change, unchecked_loads, stored_rows)
    return stored_rows


def record_unchecked_loads(
    change: Change, previous_loads: list[str], stored_rows: DataFrame
) -> None:
    """Record that the next fraud check must cover `previous_loads` and `stored_rows`."""
    load_dirs = {
        file.rpartition("/")[0] for file in map(unquote, stored_rows.inputFiles())
    }
    change.note(LEDGER, unchecked_loads=[*previous_loads, *load_dirs])


def deduplicate_and_quarantine(change: Change, new_rows: DataFrame) -> DataFrame:
    """Return the first row per transaction number, quarantining duplicates and unnumbered rows.

    An unnumbered row reappears in every load, but is only quarantined the first time.
    """
    classified = ingest.with_disposition(new_rows)
    rejected = classified.filter("disposition != 'loaded'").withColumnRenamed(
        "disposition", "reason"
    )
    change.append(
        LOAD_QUARANTINE,
        null_safe_anti_join(rejected, change.draft.read(LOAD_QUARANTINE)),
    )
    return classified.filter("disposition = 'loaded'").drop("disposition")


def validate_feed(books: Books) -> DataFrame:
    """Split the feed into clean and quarantine tables, and return the violation count per rule."""
    validated = ingest.with_rule_violations(*books.read_all(FEED, TERMINALS))
    validated = validated.withColumn("is_clean", F.size("broken_rules") == 0)
    with books.change() as change:
        change.split(validated, "is_clean", CLEAN_FEED, FEED_QUARANTINE)
    return ingest.count_rule_violations(books.read(FEED_QUARANTINE))
