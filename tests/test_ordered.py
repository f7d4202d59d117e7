"""Tests that sliced windows match plain windows and distribute a hot key across tasks."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import count_rows, create_df, nulls_last, session_settings
from tillbook.operators.ordered import (
    RunningAggregate,
    with_previous,
    with_row_numbers,
    with_running_totals,
)
from tillbook.schemas import BIGINT, TEXT, Table, build_schema
from tillbook.session import SLICE_ROWS_SETTING

ROWS = Table("rows", build_schema(name=TEXT, time=BIGINT, weight=BIGINT))


def random_rows(copies: int) -> list[tuple]:
    rng = Random(copies)
    names = ["hot"] * 6 + ["", "a", "B", "～", "🍵", None]
    rows = [
        (rng.choice(names), rng.choice([None, *range(150)]), rng.randrange(1, 9))
        for _ in range(600)
    ]
    return rows + rows[:40] + [("hot", 70, 3)] * copies + [(None, None, 1)] * copies


def group_by_name(rows: list[tuple]) -> list[list[tuple]]:
    return [
        list(group)
        for _, group in groupby(sorted(rows, key=nulls_last), lambda row: row[0])
    ]


@pytest.fixture(
    params=["3", "100", "1000000"], ids=["tiny slices", "few slices", "one slice"]
)
def any_slices(spark, request):
    with session_settings(spark, {SLICE_ROWS_SETTING: request.param}):
        yield


@pytest.mark.parametrize("copies", [0, 400])
@pytest.mark.parametrize("distinct", [False, True])
def test_with_previous_matches_python_reference(spark, any_slices, copies, distinct):
    rows = random_rows(copies)
    expected = Counter(
        (*row, previous_row is None, *(previous_row or [None] * 3)[1:])
        for group in group_by_name(list(set(rows)) if distinct else rows)
        for previous_row, row in zip([None, *group], group)
    )
    result_df = with_previous(
        create_df(spark, ROWS, rows), ["name"], ["time"], distinct=distinct
    )
    assert count_rows(result_df) == expected


@pytest.mark.parametrize("copies", [0, 400])
def test_running_totals_match_python_reference(spark, any_slices, copies):
    rows = random_rows(copies)
    expected_rows = [
        (*row, running_total)
        for group in group_by_name(rows)
        for row, running_total in zip(group, accumulate(row[2] for row in group))
    ]
    result_df = with_running_totals(
        create_df(spark, ROWS, rows),
        ["name", "time"],
        so_far=RunningAggregate("weight", per=["name"]),
        row_no=RunningAggregate(),
    )
    assert count_rows(result_df) == Counter(
        (*row, row_no) for row_no, row in enumerate(expected_rows, 1)
    )


def test_partition_keys_must_be_leading_sort_columns(spark):
    with pytest.raises(ValueError, match="leading sort columns"):
        with_running_totals(
            create_df(spark, ROWS, []), ["time"], row_no=RunningAggregate(per=["name"])
        )


@pytest.mark.parametrize("time", ["id", "0L"], ids=["one key", "identical rows"])
@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_previous(df, ["name"], ["time"]),
        lambda df: with_row_numbers(df, ["time"], "row_no", per=["name"]),
    ],
    ids=["previous", "numbers"],
)
def test_distributes_hot_key_across_partitions(spark, operator, time):
    df = spark.range(20_000).selectExpr(
        "IF(id < 0, 'cold', 'hot') AS name", f"{time} AS time"
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: "100"}):
        rows_per_task = count_rows(
            operator(df).withColumn("task", F.spark_partition_id()), "task"
        )
    assert rows_per_task.total() == 20_000
    assert max(rows_per_task.values()) < 20_000 / 3
