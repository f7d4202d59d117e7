"""Track the latest known balance of each card from out-of-order downloads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.cards import latest_balances
from tillbook.schemas import BIGINT, MONEY, TEXT, TIME, Table, build_schema
from tillbook.sources.books import Books, Change
from tillbook.streaming.feed import start_stream

CARD_BALANCES = Table(
    "card_balances",
    build_schema(card_id=TEXT, balance=MONEY, last_used=TIME, last_nr=BIGINT),
    key=("card_id",),
)


def stream_card_balances(
    books: Books, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest balance of each card in a micro-batch.

    The state is a single record per card, so this is a plain streaming aggregation.
    Open `books` with a session from `build_stateful_session` to keep that state off-heap.
    """
    balances_df = latest_balances(feed)
    return start_stream(
        books, "card_balances", balances_df, _upsert_balances, interval, "update"
    )


def _upsert_balances(change: Change, balances_df: DataFrame) -> None:
    change.upsert(CARD_BALANCES, balances_df)
