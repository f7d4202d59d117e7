"""Tests for reading supplied tables and committing changes atomically."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import may_2018
from tests.support import (
    Stopped,
    create_arrow_table,
    count_rows,
    create_df,
    stop,
    values,
    write_tables,
)
from tillbook import Books
from tillbook.errors import BooksError, SchemaError
from tillbook.schemas import (
    BIGINT,
    FEED,
    LEDGER,
    SETTLEMENTS,
    TEXT,
    Table,
    build_schema,
)
from tillbook.sources.scratch import materialise, scratch_scope

NOTES = Table("notes", build_schema(id=BIGINT, text=TEXT), key=("id",))


@pytest.fixture
def data_dir(tmp_path):
    ledger = [
        {"transaction_nr": 1, "lodge_ref": "paid"},
        {"transaction_nr": 2, "lodge_ref": ""},
    ]
    return write_tables(tmp_path / "data", feed=may_2018.TRANSACTIONS, ledger=ledger)


@pytest.fixture
def books(spark, data_dir, tmp_path):
    return Books.open(spark, data_dir).fork(str(tmp_path / "books"))


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda feed: feed.drop_columns("card_id"), "lacks the column card_id"),
        (
            lambda feed: feed.set_column(
                6, "transaction_amount", feed[6].cast(pa.float64())
            ),
            "transaction_amount is double",
        ),
    ],
)
def test_missing_or_mistyped_column_raises_schema_error(
    spark, data_dir, damage, message
):
    pq.write_table(
        damage(create_arrow_table(FEED, may_2018.TRANSACTIONS)),
        f"{data_dir}/feed.parquet",
    )
    with pytest.raises(SchemaError, match=message):
        Books.open(spark, data_dir).read(FEED)


def test_missing_ledger_raises_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(SchemaError, match="ledger not found"):
        Books.open(spark, str(tmp_path)).read(LEDGER)


def test_empty_lodge_ref_is_treated_as_unsettled(books):
    assert values(books.open_ledger(), "transaction_nr") == [2]
    assert values(books.settled_ledger(), "transaction_nr") == [1]
    assert values(books.read(LEDGER), "lodge_ref") == ["paid", None]


def test_supplied_tables_are_read_only(spark, data_dir):
    with pytest.raises(BooksError, match="read-only"), Books.open(
        spark, data_dir
    ).change():
        pass


def test_rejects_writes_to_input_tables(books):
    with pytest.raises(BooksError, match="feed is an input"), books.change() as change:
        change.clear(FEED)


def test_open_reads_latest_commit(spark, books):
    for version in range(10):
        with books.change() as change:
            change.mark("number", version)
        assert Books.open(spark, books.root).mark("number") == version


def test_failed_change_commits_nothing(spark, books):
    with pytest.raises(Stopped), books.change() as change:
        change.append_unsettled(books.read(FEED))
        change.mark("progress", 1)
        assert change.draft.read(LEDGER).count() == 11
        stop()
    for reader in (books, Books.open(spark, books.root)):
        assert reader.read(LEDGER).count() == 2
        assert reader.mark("progress") is None


def test_dataframe_keeps_its_snapshot_after_commit(books):
    snapshot_df = books.read(LEDGER)
    with books.change() as change:
        change.clear(LEDGER)
    assert (snapshot_df.count(), books.read(LEDGER).count()) == (2, 0)


def test_second_concurrent_writer_fails_with_conflict(spark, books):
    stale_books = Books.open(spark, books.root)
    with books.change() as change:
        change.mark("winner", "first")
    with pytest.raises(BooksError, match="another job"), stale_books.change() as change:
        change.mark("winner", "second")
    assert Books.open(spark, books.root).mark("winner") == "first"


def test_fork_cannot_modify_or_overwrite_source(spark, books):
    with books.fork().change() as change:
        change.clear(LEDGER)
    with pytest.raises(BooksError):
        books.fork(books.root)
    assert Books.open(spark, books.root).read(LEDGER).count() == 2


def test_append_fills_missing_columns_with_null_and_rejects_unknown_columns(
    spark, books
):
    with books.change() as change:
        change.append(
            SETTLEMENTS, spark.sql("SELECT 7 AS merchant_id, 1.5 AS total_amount")
        )
        with pytest.raises(SchemaError, match="no column amount"):
            change.append(SETTLEMENTS, spark.sql("SELECT 1.5 AS amount"))
    assert books.read(SETTLEMENTS).collect() == [(None, 7, None, None, 1.5)]


def test_upsert_applies_updates_and_deletes_and_compacts_files(spark, books):
    for version in range(12):
        with books.change() as change:
            updates_df = create_df(
                spark, NOTES, [(0, f"v{version}"), (version + 1, "new"), (-1, "")]
            )
            change.upsert(
                NOTES,
                updates_df.withColumn("gone", updates_df.id < 0),
                withdrawn="gone",
            )
    with books.change() as change:
        change.upsert(
            NOTES, spark.sql("SELECT 3L AS id, true AS gone"), withdrawn="gone"
        )
    expected = {
        (0, "v11"),
        *((note_id, "new") for note_id in range(1, 13) if note_id != 3),
    }
    assert count_rows(books.read(NOTES)) == dict.fromkeys(expected, 1)
    assert len({Path(file).parent for file in books.read(NOTES).inputFiles()}) <= 8


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialise(spark.range(3), "numbers")
    with scratch_scope(spark):
        file = Path(urlparse(materialise(unscoped_df, "copy").inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    assert unscoped_df.count() == 3
