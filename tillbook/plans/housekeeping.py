"""Jobs that create, truncate, archive and summarise tables."""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillbook.functions.money import total
from tillbook.operators.joins import lookup
from tillbook.operators.sketches import daily_card_sketches, merge_daily_sketches
from tillbook.plans.counters import COUNTED_TABLES, preserve_id_counter, last_issued
from tillbook.schemas import (
    BIGINT,
    DATE,
    FEED,
    INT,
    LEDGER,
    OWNED_TABLES,
    SETTLEMENTS,
    TEXT,
    Table,
    build_schema,
)
from tillbook.sources.books import Books
from tillbook.sources.tables import require_schema, scan_table

LEDGER_ARCHIVE = Table(
    "ledger_archive",
    build_schema(LEDGER.schema, area=TEXT, settle_date=DATE),
    partition_by=("area", "settle_date"),
)
DAILY_CARD_SKETCHES = Table(
    "daily_card_sketches", build_schema(trade_day=DATE, sketch=BinaryType())
)

_RESET_REPORT_SCHEMA = build_schema(
    table_name=TEXT,
    rows_before=BIGINT,
    rows_after=BIGINT,
    column_count=INT,
    next_counter=BIGINT,
)


def initialize_books(source: Books, root: str) -> Books:
    """Fork `source` into new books at `root`, creating missing job-owned tables as empty."""
    # Fail fast so a mistyped data directory isn't mistaken for one with an empty ledger.
    require_schema(source.spark, FEED, source.supplied_path(FEED))
    books = source.fork(root)
    with books.change() as change:
        for table in OWNED_TABLES:
            if table.supplied and not books.has(table):
                change.clear(table)
    return books


def reset_tables(books: Books, tables: Sequence[Table] = OWNED_TABLES) -> DataFrame:
    """Create or truncate tables, preserving their ID counters, and return a report row for each.

    Each becomes an empty Parquet table with its schema. The report is built by reopening the books
    and reading those files back. Old rows are only logically removed; no files are deleted.
    """
    rows_before = {
        table: books.read(table).count() if books.has(table) else 0 for table in tables
    }
    with books.change() as change:
        for table in tables:
            if table in COUNTED_TABLES and rows_before[table]:
                preserve_id_counter(change, table)
            change.replace(table, scan_table(books.spark, table))

    reopened = Books.open(books.spark, books.root)
    report = []
    for table in tables:
        truncated = reopened.read(table)
        # An empty partitioned table has no data files.
        if files := truncated.inputFiles():
            truncated = books.spark.read.parquet(*map(unquote, files))
        next_counter = (
            last_issued(reopened, table) + 1 if table in COUNTED_TABLES else None
        )
        stats = (
            table.name,
            rows_before[table],
            truncated.count(),
            len(truncated.columns),
            next_counter,
        )
        report.append(dict(zip(_RESET_REPORT_SCHEMA.names, stats)))
    return books.spark.createDataFrame(
        pa.Table.from_pylist(report), _RESET_REPORT_SCHEMA
    )


def append_rows(books: Books, table: Table, rows: DataFrame) -> DataFrame:
    """Append rows to any table, filling missing columns with null, and return them as stored."""
    with books.change() as change:
        return change.append(table, rows)


def compact_table(books: Books, table: Table) -> None:
    """Compact a table's small files into a single directory of evenly sized files."""
    rows = books.read(table, verbatim=True)
    with books.change() as change:
        change.replace(table, rows.hint("rebalance", *table.partition_by))
        change.note(table, **books.notes(table))


def archive_ledger(books: Books) -> DataFrame:
    """Archive the ledger partitioned by settlement date and return a summary of each partition.

    The area 'settled' has a partition per day, 'open' holds the unsettled rows, and 'orphan' the
    rows whose reference has no dated settlement. Each can be read separately from `LEDGER_ARCHIVE`.
    """
    ledger, settlements = books.read_all(LEDGER, SETTLEMENTS)
    settle_dates = settlements.groupBy("lodge_ref").agg(
        F.min("settle_date").alias("settle_date")
    )
    area = (
        F.when(F.col("lodge_ref").isNull(), "open")
        .when(F.col("settle_date").isNull(), "orphan")
        .otherwise("settled")
    )
    archive_rows = lookup(ledger, settle_dates, "lodge_ref").withColumn("area", area)
    with books.change() as change:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        archive = change.replace(
            LEDGER_ARCHIVE, archive_rows.hint("rebalance", *LEDGER_ARCHIVE.partition_by)
        )
    return archive.groupBy(*LEDGER_ARCHIVE.partition_by).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("lodge_ref").alias("lodgements"),
        total("transaction_amount").alias("total_amount"),
    )


def update_card_sketches(books: Books, rows: DataFrame) -> DataFrame:
    """Merge the cards in `rows` into the stored daily sketches and return all sketches.

    The update is idempotent, so it is safe to pass overlapping loads.
    """
    sketches = daily_card_sketches(rows).unionByName(books.read(DAILY_CARD_SKETCHES))
    with books.change() as change:
        return change.replace(DAILY_CARD_SKETCHES, merge_daily_sketches(sketches))
