"""Tests for the runs table, the audit log, and jobs that reset, archive or compact tables."""

from contextlib import nullcontext
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import may_2018
from tests.support import Stopped, count_rows, stop, values, write_tables
from tillbook import Books
from tillbook.errors import MasterDataError
from tillbook.plans import housekeeping
from tillbook.plans.loading import load_feed
from tillbook.plans.runs import append_audit_log, begin_run, mark_run_successful
from tillbook.plans.settlement import daily_settlement, settle_transactions
from tillbook.schemas import AUDIT_LOG, LEDGER, OWNED_TABLES, RUNS

NOON = datetime(2018, 5, 30, 12)


@pytest.mark.parametrize(
    ("earlier", "is_accepted"),
    [
        (("2018-05-29 23:57", "2018-05-30 00:00", "SUCCESS"), False),
        (("2018-05-30 08:00", "2018-05-31 00:00", "SUCCESS"), True),
        (("2018-05-30 08:00", None, "SUCCESS"), True),
        (("2018-05-30 08:00", "2018-05-30 08:00", None), True),
    ],
)
def test_only_successful_run_ending_same_day_blocks_new_run(
    spark, tmp_path, earlier, is_accepted
):
    books = Books.open(spark, write_tables(tmp_path, runs=[(4, *earlier)])).fork()
    assert (begin_run(books, NOON) is not None) == is_accepted
    assert values(books.read(RUNS), "run_id") == [4, 5]


def test_mark_run_successful_updates_only_matching_run_id(spark, tmp_path):
    books = Books.open(spark, write_tables(tmp_path)).fork()
    first_run = begin_run(books, NOON)
    begin_run(books, NOON)
    with books.change() as txn:
        mark_run_successful(txn, first_run, NOON)
    assert count_rows(books.read(RUNS), "run_id", "outcome") == {
        (1, "SUCCESS"): 1,
        (2, "FAIL"): 1,
    }


def test_audit_log_persists_after_job_failure(spark, tmp_path):
    books = Books.open(spark, write_tables(tmp_path, audit_log=[(7, None, "")])).fork()
    messages_df = spark.sql(
        "SELECT explode(array('b', 'a', 'b', repeat('🍵', 101))) AS message"
    )
    append_audit_log(books, messages_df, NOON)
    with pytest.raises(MasterDataError):
        daily_settlement(books, NOON)
    assert sorted(Books.open(spark, books.root).read(AUDIT_LOG).collect()) == [
        (7, None, ""),
        (8, NOON, "a"),
        (9, NOON, "b"),
        (10, NOON, "b"),
        (11, NOON, "🍵" * 100),
    ]


@pytest.mark.parametrize("stops", [False, True])
def test_running_job_can_append_to_audit_log(spark, tmp_path, stops):
    data_dir = write_tables(
        tmp_path, ledger=may_2018.TRANSACTIONS, **may_2018.MASTER_DATA
    )
    books = Books.open(spark, data_dir).fork()

    def approve(result):
        append_audit_log(
            books, result.settlements.selectExpr("merchant_name AS message"), NOON
        )
        if stops:
            stop()

    with pytest.raises(Stopped) if stops else nullcontext():
        settle_transactions(books, NOON, approve=approve)
    reopened = Books.open(spark, books.root)
    assert sorted(reopened.read(AUDIT_LOG).collect()) == [
        (1, NOON, "Alder"),
        (2, NOON, "Birch"),
    ]
    assert values(reopened.read(RUNS), "outcome") == ["FAIL" if stops else "SUCCESS"]


def test_log_id_sequence_continues_after_fork_compaction_and_reset(spark, tmp_path):
    def append_and_get_log_ids(books):
        append_audit_log(books, spark.sql("SELECT 'hello' AS message"), NOON)
        return values(books.read(AUDIT_LOG), "log_id")

    books = Books.open(spark, write_tables(tmp_path)).fork()
    assert append_and_get_log_ids(books) == [1]
    assert append_and_get_log_ids(books.fork()) == [1, 2]
    housekeeping.compact_table(books, AUDIT_LOG)
    assert append_and_get_log_ids(books) == [1, 2]
    housekeeping.reset_tables(books, [AUDIT_LOG])
    assert append_and_get_log_ids(books) == [3]


def test_reset_preserves_counters_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, feed=may_2018.TRANSACTIONS, **may_2018.MASTER_DATA
    )
    source_snapshot = {file: file.read_bytes() for file in tmp_path.iterdir()}
    books = Books.open(spark, data_dir).fork()
    daily_settlement(books, NOON)

    first_df, second_df = (housekeeping.reset_tables(books) for _ in range(2))
    assert values(first_df, "rows_before") == [0, 0, 0, 1, 2, 9]
    assert count_rows(second_df) == count_rows(
        first_df.withColumn("rows_before", F.lit(0))
    )
    assert values(first_df, "column_count") == [3, 5, 5, 11, 11, 11]
    for table in OWNED_TABLES:
        stored_df = spark.read.parquet(*books.read(table).inputFiles())
        assert (stored_df.schema, stored_df.count()) == (table.schema, 0)

    result = daily_settlement(books, NOON)
    assert values(result.settlements, "lodge_ref") == [
        "053020180000003",
        "053020180000004",
    ]
    assert values(books.read(RUNS), "run_id") == [2]
    assert source_snapshot == {file: file.read_bytes() for file in tmp_path.iterdir()}


def test_archive_is_idempotent_and_partitioned_by_settle_date(spark, messy_dir):
    books = Books.open(spark, messy_dir).fork()
    housekeeping.archive_ledger(books)
    housekeeping.archive_ledger(books)
    archive_df = books.read(housekeeping.LEDGER_ARCHIVE)
    assert count_rows(archive_df, *LEDGER.columns) == count_rows(books.read(LEDGER))

    single_day_df = archive_df.filter(F.col("settle_date") == date(2023, 12, 31))
    files = values(single_day_df.select(F.input_file_name().alias("file")), "file")
    partitions = {Path(file).parts[-3:-1] for file in files}
    assert partitions == {("area=settled", "settle_date=2023-12-31")}


def test_compaction_preserves_rows(spark, messy_dir):
    books = Books.open(spark, messy_dir).fork()
    load_feed(books)
    rows_before = count_rows(books.read(LEDGER)), count_rows(books.open_ledger())
    housekeeping.compact_table(books, LEDGER)
    assert (
        count_rows(books.read(LEDGER)),
        count_rows(books.open_ledger()),
    ) == rows_before
    assert len({Path(file).parent for file in books.read(LEDGER).inputFiles()}) == 1
