"""Sequence counters for lodgement references, run ids and log ids.

A counter's value is the highest id in its table. When a table is truncated, that value is saved as
a high-water mark, so ids are never reused. Jobs that issue references record the last one in the
table's metadata, so the next job can avoid a full table scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.banking import parse_lodge_counter
from tillbook.schemas import AUDIT_LOG, RUNS, SETTLEMENTS, Table
from tillbook.sources.books import Books, Change

COUNTED_TABLES = (SETTLEMENTS, RUNS, AUDIT_LOG)


def last_issued(books: Books, table: Table) -> int:
    """Return the highest id ever issued for one of `COUNTED_TABLES`, or 0 if there is none."""
    if (cached_counter := books.notes(table).get("counter")) is not None:
        return cached_counter
    return last_issued_given_max(
        books, table, books.read(table).agg(F.max(_id_column(table))).head()[0]
    )


def last_issued_given_max(books: Books, table: Table, max_stored_id: int | None) -> int:
    """Return the same value as `last_issued`, given the table's precomputed maximum id."""
    return max({max_stored_id, books.mark(_counter_key(table))} - {None}, default=0)


def preserve_id_counter(change: Change, table: Table) -> None:
    """Save the table's counter as a high-water mark so that it survives row deletion."""
    change.mark(_counter_key(table), last_issued(change.draft, table))


def _id_column(table: Table) -> Column:
    if table == SETTLEMENTS:
        # References start with the month, so they do not sort chronologically as strings.
        return parse_lodge_counter(F.col("lodge_ref"))
    return F.col({RUNS: "run_id", AUDIT_LOG: "log_id"}[table])


def _counter_key(table: Table) -> str:
    return f"counter:{table.name}"
