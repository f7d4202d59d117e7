"""Read the feed as a stream and commit each micro-batch to `Books` exactly once.

No stream uses a watermark: a sale that is downloaded a month late must still be paid and checked.
History that must be retained indefinitely is stored in `Books` tables, not Spark's state store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.errors import BooksError
from tillbook.schemas import FEED
from tillbook.sources.books import Books, Change
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.tables import blank_to_null, require_schema


def read_feed_stream(books: Books, files_per_batch: int | None = None) -> DataFrame:
    """Stream feed files in arrival order. By default, all available files form one micro-batch."""
    path = books.supplied_path(FEED)
    require_schema(books.spark, FEED, path)
    reader = books.spark.readStream.schema(FEED.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so the feed can be either a single file or a directory.
    parent_dir, _, name = path.rpartition("/")
    return blank_to_null(reader.parquet(f"{parent_dir}/{{{name}}}"))


def start_stream(
    books: Books,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Change, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch of `stream_df` in its own commit.

    The query stops once it has caught up, unless a trigger `interval` such as '1 minute' is set.
    Each batch ID is committed with its writes, so batches replayed after a restart are skipped.
    """
    books.require_writable()
    checkpoint_dir = f"{books.root}/checkpoints/{name}"
    last_batch_key = f"stream:{name}"
    has_checkpoint = HadoopFileSystem(books.spark, checkpoint_dir).exists(
        checkpoint_dir
    )
    if books.mark(last_batch_key) is not None and not has_checkpoint:
        raise BooksError(
            f"the books hold output of the {name} stream, but not its checkpoint"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= books.mark(last_batch_key, -1):
            # Stateful operators must still process the replayed batch to commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with books.change() as change:
            apply_batch(change, batch_df)
            change.mark(last_batch_key, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
