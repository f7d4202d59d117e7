"""Tests for assigning settlement references over many days without an oversized broadcast."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import count_rows, create_df, session_settings
from tillbook.operators.carry import assign_settlements_over_days
from tillbook.schemas import DATE, LEDGER, SETTLEMENTS, Table, build_schema
from tillbook.session import SLICE_ROWS_SETTING
from tillbook.sources.scratch import materialise

DAYS = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(31)]
PAYABLE = Table("payable", build_schema(LEDGER.schema, payable_from=DATE))
BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def stamp(spark):
    """Return a function that assigns settlement references to sales.

    Merchant 1 has 2,000 terminals and was paid on the 10th and the 30th.
    """
    large_merchant_df = spark.range(0, 2_000, 1, 1).selectExpr(
        "'T' || id AS terminal_id", "1L AS merchant_id"
    )
    other_terminals_df = spark.sql("VALUES ('unpaid', 2L), ('unowned', NULL)")
    terminals_df = materialise(large_merchant_df.union(other_terminals_df), "terminals")
    settlements_df = create_df(
        spark, SETTLEMENTS, [(DAYS[9], 1, None, "first"), (DAYS[29], 1, None, "second")]
    )

    def assign_references(sales):
        rows = [
            {"transaction_nr": txn_nr, "terminal_id": terminal, "payable_from": day}
            for txn_nr, terminal, day in sales
        ]
        return assign_settlements_over_days(
            create_df(spark, PAYABLE, rows), terminals_df, settlements_df, DAYS
        )

    return assign_references


@pytest.mark.parametrize("limit", ["10m", "200k", "-1"])
def test_assigns_row_to_next_settlement_of_its_merchant(spark, stamp, limit):
    expected = {
        (1, "T0", DAYS[0]): "first",
        (2, "T1999", DAYS[9]): "first",
        (3, "T0", DAYS[10]): "second",
        (4, "T0", DAYS[30]): None,
        (5, "T0", date(2023, 12, 31)): None,
        (6, "T0", None): None,
        (7, "unpaid", DAYS[0]): None,
        (8, "unowned", DAYS[0]): None,
        (9, "unknown", DAYS[0]): None,
        (10, None, DAYS[0]): None,
    }
    with session_settings(spark, {BROADCAST_LIMIT: limit}):
        actual = count_rows(
            stamp([*expected, *expected]), "transaction_nr", "lodge_ref"
        )
    assert actual == Counter(
        {(txn_nr, ref): 2 for (txn_nr, *_), ref in expected.items()}
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [("10m", True), ("200k", False)])
def test_compressed_size_does_not_trigger_broadcast_of_references(
    spark, stamp, capsys, limit, is_broadcast
):
    with session_settings(spark, {BROADCAST_LIMIT: limit}):
        stamp([(1, "T0", DAYS[0])]).explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast


def test_skewed_terminal_is_spread_across_partitions(spark, stamp):
    settings = {BROADCAST_LIMIT: "200k", SLICE_ROWS_SETTING: "10"}
    with session_settings(spark, settings | {"spark.sql.adaptive.enabled": "false"}):
        assigned_df = stamp([(txn_nr, "T0", DAYS[0]) for txn_nr in range(3_200)])
        partition_counts = count_rows(
            assigned_df.withColumn("task", F.spark_partition_id()), "task", "lodge_ref"
        )
    assert partition_counts.total() == 3_200 and {
        ref for _, ref in partition_counts
    } == {"first"}
    assert max(partition_counts.values()) < 3_200 / 3
