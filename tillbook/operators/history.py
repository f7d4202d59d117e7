"""Find the stored rows adjacent to new rows without scanning the full history.

A check against the previous row changes only for a new row and its successor, so the only history
it needs is each new row's two *neighbours*.

History is partitioned by day and indexed by a *directory* with one row per card: the `days` on
which the card has rows, and the first and last row of each of its sessions (`spells`). A session
ends when the card is inactive for more than `SESSION_GAP_DAYS`. A row outside all sessions has both
neighbours in the directory. That covers in-order rows, however long the card was idle, and rows
misdated by years through clock skew, which form their own sessions. A row inside a session has its
neighbours on the same day or on the card's nearest active days before and after, so it needs at
most three partitions, all within the session gap.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from tillbook.functions.dates import day_of
from tillbook.schemas import DATE, LEDGER, TEXT, build_schema

SESSION_GAP_DAYS = 31

# Partition dates are clamped to this range so that bad timestamps cannot make day lists unbounded.
_FIRST_DAY = date(1970, 1, 1)
_LAST_DAY = date(2100, 1, 1)


def partition_day() -> Column:
    """Return a row's partition date. Null dates sort last, so they go in the last partition."""
    day = F.coalesce(day_of("transaction_date"), F.lit(_LAST_DAY))
    return F.least(F.greatest(day, F.lit(_FIRST_DAY)), F.lit(_LAST_DAY))


def directory_schema(order_by: Sequence[str]) -> StructType:
    """Return the directory schema for card histories sorted by the ledger columns `order_by`."""
    sort_key = build_schema(day=DATE)
    for name in order_by:
        sort_key = build_schema(
            sort_key,
            **{f"no_{name}": BooleanType(), name: LEDGER.schema[name].dataType},
        )
    session = build_schema(first=sort_key, last=sort_key)
    return build_schema(card_id=TEXT, days=ArrayType(DATE), spells=ArrayType(session))


def daily_arrival_bounds(new_rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Collect each card's first and last new row per day into the `arrived` array."""
    # Structs sort nulls first, so an is-null flag before each value gives nulls-last ordering.
    key_fields = (
        part for name in order_by for part in (F.isnull(name).alias(f"no_{name}"), name)
    )
    sort_key = F.struct(partition_day().alias("day"), *key_fields)
    return (
        new_rows.groupBy("card_id", partition_day())
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .groupBy("card_id")
        .agg(F.collect_list(F.struct("first", "last")).alias("arrived"))
    )


def days_to_read(cards: DataFrame) -> DataFrame:
    """Return each `card_id` and `trade_day` that may hold a neighbour missing from the directory.

    Here and below, `cards` is `daily_arrival_bounds` joined to the directory, whose columns are
    null for a new card.
    """
    late_arrival_days = """filter(arrived, new -> exists(
        spells, spell -> new.first < spell.last AND new.last > spell.first)).first.day"""
    nearest_days = f"""filter(
        array(
            array_max(filter(days, day -> day < late)),
            IF(array_contains(days, late), late, NULL),
            array_min(filter(days, day -> day > late))),
        day -> abs(datediff(day, late)) <= {SESSION_GAP_DAYS})"""
    scan_days = f"array_distinct(flatten(transform({late_arrival_days}, late -> {nearest_days})))"
    return cards.selectExpr("card_id", f"explode({scan_days}) AS trade_day")


def session_boundary_rows(cards: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the first and last row of each session stored in the directory for these cards."""
    boundaries = F.inline(F.array_union("spells.first", "spells.last"))
    return cards.select("card_id", boundaries).select("card_id", *order_by)


def update_directory(cards: DataFrame) -> DataFrame:
    """Return the directory entries for these cards with their new rows merged in."""
    sorted_intervals = (
        "sort_array(IF(spells IS NULL, arrived, concat(spells, arrived))) AS parts"
    )
    latest = "element_at(merged, -1)"
    sessions = f"""aggregate(parts, slice(parts, 1, 1), (merged, next) -> IF(
        datediff(next.first.day, {latest}.last.day) > {SESSION_GAP_DAYS},
        array_append(merged, next),
        array_append(
            slice(merged, 1, size(merged) - 1),
            struct({latest}.first AS first, greatest({latest}.last, next.last) AS last))))"""
    days = "sort_array(array_union(coalesce(days, array()), arrived.first.day)) AS days"
    return cards.selectExpr("card_id", days, sorted_intervals).selectExpr(
        "card_id", "days", f"{sessions} AS spells"
    )
