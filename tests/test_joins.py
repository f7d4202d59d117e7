"""Tests that salted joins match plain joins and distribute a hot key across tasks."""

import pytest
from pyspark.sql import functions as F

from tests.support import count_rows, session_settings
from tillbook.operators.joins import lookup, null_safe_anti_join


@pytest.fixture
def rows(spark):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id WHEN 2 THEN 2 ELSE -1 END AS key"
    )
    return spark.range(0, 2_000, 1, 16).selectExpr(key_expr, "id % 3 AS value")


@pytest.fixture
def table(spark):
    return spark.range(100).selectExpr("nullif(id, 0) AS key", "id * 10 AS detail")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(as_if_huge, rows, table, how):
    assert count_rows(lookup(rows, table, "key", how)) == count_rows(
        rows.join(table, "key", how)
    )


def test_lookup_rejects_full_outer_join(rows, table):
    with pytest.raises(ValueError, match="full"):
        lookup(rows, table, "key", "full")


@pytest.mark.parametrize(
    ("value", "partitions"), [("id", 1), ("0", 32)], ids=["distinct", "alike"]
)
def test_lookup_distributes_hot_key_across_partitions(
    spark, as_if_huge, table, value, partitions
):
    ids_df = spark.range(0, 3_200, 1, partitions)
    df = ids_df.selectExpr("IF(id < 0, id, 2) AS key", f"{value} AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_task = count_rows(
            lookup(df, table, "key").withColumn("task", F.spark_partition_id()), "task"
        )
    assert rows_per_task.total() == 3_200
    assert max(rows_per_task.values()) < 3_200 / 3


def test_null_safe_anti_join_keeps_duplicates_and_matches_nulls(as_if_huge, rows):
    excluded_df = rows.filter("value = 0")
    assert count_rows(null_safe_anti_join(rows, excluded_df)) == count_rows(
        rows.filter("value != 0")
    )
