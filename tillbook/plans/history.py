"""Card history storage, partitioned by day to support incremental checks after each load."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators import history
from tillbook.operators.joins import lookup
from tillbook.schemas import DATE, LEDGER, Table, build_schema
from tillbook.session import run_concurrently
from tillbook.sources.books import Books, Change
from tillbook.sources.scratch import materialise

# Maximum number of card IDs to push down to the directory scan. More would hit most of its pages.
_MAX_PUSHDOWN_CARDS = 500
# For longer IN lists, Parquet skips pages using only the list's min and max values.
_CARDS_PER_IN_LIST = 10


class CardHistory:
    """Manages the `rows` and `directory` tables of a history sorted by `order` within each card."""

    def __init__(self, name: str, order: Sequence[str]) -> None:
        self.order = list(order)
        self.columns = ["card_id", *order]
        self.rows = Table(
            name,
            build_schema(
                [LEDGER.schema[column] for column in self.columns], trade_day=DATE
            ),
            partition_by=("trade_day",),
            sort_by=("card_id",),
        )
        self.directory = Table(
            f"{name}_directory",
            history.directory_schema(order),
            key=("card_id",),
            sort_by=("card_id",),
        )

    def restart(self, change: Change, rows: DataFrame) -> None:
        """Rebuild the history from `rows`, skipping those with a null `card_id`."""
        change.clear(self.rows)
        change.clear(self.directory)
        self._file(change, rows, self._cards(change.draft, rows))

    def extend(self, change: Change, new_rows: DataFrame) -> DataFrame:
        """Append the `new_rows` that have a `card_id` and return the existing rows around them.

        The result includes each new row's predecessor and successor. It may also contain duplicates
        and extra rows that are not adjacent to any new row. A check that compares each row with its
        predecessor therefore yields the same deltas on this subset as on the full history.
        `new_rows` is read more than once, so it should be a scan or a materialised DataFrame.
        """
        cards = self._cards(change.draft, new_rows)
        neighbours = self._neighbours(change.draft, cards)
        self._file(change, new_rows, cards)
        return neighbours

    def entries(self, books: Books, cards: DataFrame) -> DataFrame:
        """Return directory rows for the distinct `cards`, with predicate pushdown for small sets."""
        directory_rows = books.read_matching(self.directory, cards)
        return (
            directory_rows.filter(_build_card_pushdown_filter(cards))
            if directory_rows.inputFiles()
            else directory_rows
        )

    def _cards(self, books: Books, new_rows: DataFrame) -> DataFrame:
        card_rows = new_rows.filter("card_id IS NOT NULL")
        directory_rows = self.entries(books, card_rows.select("card_id").distinct())
        cards = history.daily_arrival_bounds(card_rows, self.order).join(
            directory_rows, "card_id", "left"
        )
        return materialise(cards, "arriving-cards")

    def _neighbours(self, books: Books, cards: DataFrame) -> DataFrame:
        boundary_rows = history.session_boundary_rows(cards, self.order)
        lookup_keys = materialise(history.days_to_read(cards), "days-to-read")
        if not (
            days := [
                day for (day,) in lookup_keys.select("trade_day").distinct().collect()
            ]
        ):
            return boundary_rows
        partition_rows = books.read(self.rows, verbatim=True).filter(
            F.col("trade_day").isin(days)
        )
        matched_rows = lookup(
            partition_rows, lookup_keys, lookup_keys.columns, "left_semi"
        )
        return boundary_rows.union(matched_rows.select(*self.columns))

    def _file(self, change: Change, new_rows: DataFrame, cards: DataFrame) -> None:
        rows = new_rows.filter("card_id IS NOT NULL").select(*self.columns)
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        rows = rows.withColumn("trade_day", history.partition_day()).hint(
            "rebalance", "trade_day"
        )
        run_concurrently(
            change.draft.spark,
            lambda: change.append(self.rows, rows),
            lambda: change.upsert(self.directory, history.update_directory(cards)),
        )


def _build_card_pushdown_filter(cards: DataFrame) -> Column:
    """Build a Parquet pushdown filter for `cards`, or match all rows if there are too many."""
    card_ids = sorted(
        card_id for (card_id,) in cards.limit(_MAX_PUSHDOWN_CARDS + 1).collect()
    )
    if len(card_ids) > _MAX_PUSHDOWN_CARDS:
        return F.lit(True)
    predicates = (
        F.col("card_id").isin(*batch) for batch in batched(card_ids, _CARDS_PER_IN_LIST)
    )
    return reduce(or_, predicates, F.lit(False))
