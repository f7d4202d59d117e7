"""Test helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.schemas import DATE, INPUT_TABLES, MONEY, OWNED_TABLES, TIME, Table
from tillbook.session import SLICE_ROWS_SETTING

# Force the large-scale code paths on small inputs: sliced windows, salted joins and no broadcast.
LARGE_SCALE_CONF = {
    SLICE_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

SUPPLIED_TABLES = [table for table in (*INPUT_TABLES, *OWNED_TABLES) if table.supplied]

Rows = Sequence[dict[str, Any] | tuple]

_PARSERS = {
    MONEY: lambda value: Decimal(str(value)),
    TIME: lambda value: datetime.fromisoformat(str(value)),
    DATE: lambda value: date.fromisoformat(str(value)),
}


class Stopped(Exception):
    """Raised to simulate a job failure."""


def stop(*_: Any, **__: Any) -> None:
    raise Stopped


def create_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, parsing time strings. Omitted values are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    columns = {}
    for field in table.schema:
        parse = _PARSERS.get(field.dataType, lambda value: value)
        values = (row.get(field.name) for row in records)
        columns[field.name] = [
            None if value is None else parse(value) for value in values
        ]
    return pa.table(columns, to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write_tables(data_dir: Path, **rows: Rows) -> str:
    """Write every supplied table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SUPPLIED_TABLES:
        path = data_dir / f"{table.name}.parquet"
        pq.write_table(create_arrow_table(table, rows.pop(table.name, [])), path)
    assert not rows, f"no such tables: {list(rows)}"
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SUPPLIED_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).to_view(table.name)
        return conn.sql(query).to_arrow_table()


def count_rows(rows: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally projected to `columns`."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def values(rows: DataFrame, column: str) -> list:
    """Return the sorted values of a column, nulls last."""
    return sorted(
        (row[0] for row in rows.select(column).collect()), key=lambda v: nulls_last([v])
    )


def nulls_last(row: Sequence) -> list:
    return [(value is None, value) for value in row]


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert count_rows(actual) == count_rows(expected)


def collect_scan_metrics(rows: DataFrame, path_filter: str = "") -> Counter:
    """Execute `rows` and sum the metrics of the Parquet scans whose path contains `path_filter`."""
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (executed_df := rows.select("*")).collect()
    totals = Counter()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    for scan in map(leaves.apply, range(leaves.size())):
        if "parquet" in scan.nodeName() and path_filter in str(
            scan.relation().location().rootPaths()
        ):
            names = filter(
                scan.metrics().contains, ("numFiles", "numPartitions", "numOutputRows")
            )
            totals.update(
                {name: scan.metrics().apply(name).value() for name in names}, scans=1
            )
    return totals


def count_shuffled_rows(rows: DataFrame) -> int:
    """Execute `rows` and return the total number of shuffle records written."""
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (executed_df := rows.select("*")).collect()
    total = 0
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return total


def count_spark_jobs(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Call `action` and return the number of Spark jobs it triggers."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


@contextmanager
def session_settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
