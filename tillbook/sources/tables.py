"""Read and write Parquet tables with fixed schemas."""

from collections.abc import Callable, Sequence
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from tillbook.errors import SchemaError
from tillbook.schemas import TEXT, TIME, Table
from tillbook.sources.files import HadoopFileSystem

# Parquet stores min/max statistics per page, so a lookup in a sorted file reads about one page.
_SORTED_PAGE_ROWS = 2_000


def scan_table(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read the raw rows under `paths`, or return an empty DataFrame if no paths are given."""
    if not paths:
        # The optimiser recognises this as an empty relation and prunes joins and unions with it.
        return conform_to_schema(spark.range(1).filter("false").drop("id"), table)
    # This option lets a single scan read multiple directories with the same partition layout.
    reader = spark.read.option("ignoreInvalidPartitionPaths", bool(table.partition_by))
    return reader.schema(table.schema).parquet(*paths)


def write_table(df: DataFrame, table: Table, path: str) -> None:
    """Write `df` to a new path with the table's partitioning and sort order, without a shuffle."""
    if table.sort_by:
        sorted_df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        writer = sorted_df.write.option(
            "parquet.page.row.count.limit", _SORTED_PAGE_ROWS
        )
    else:
        writer = df.write
    writer.parquet(path, partitionBy=list(table.partition_by) or None)


def split_files(
    spark: SparkSession,
    table: Table,
    paths: Sequence[str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> tuple[list[str], list[str]]:
    """Split `paths` into files with any row matching `filter_fn` and paths covering the rest.

    Uses a single scan. Directories with no matches are not expanded into individual files.
    """
    if not paths:
        return [], []
    df = scan_table(spark, table, *paths)
    input_paths = set(paths)
    matched_df = filter_fn(df.selectExpr("*", "_metadata.file_path AS _file"))
    matched_files = {
        _to_hadoop_path(file)
        for (file,) in matched_df.select("_file").distinct().collect()
    }

    def find_input_path(path: str) -> str:
        return (
            path if path in input_paths else find_input_path(path[: path.rindex("/")])
        )

    matched_paths = set(map(find_input_path, matched_files))
    other_files = sorted(set(map(_to_hadoop_path, df.inputFiles())) - matched_files)
    other_paths = [path for path in paths if path not in matched_paths]
    return sorted(matched_files), [
        *other_paths,
        *(f for f in other_files if find_input_path(f) in matched_paths),
    ]


def _to_hadoop_path(uri: str) -> str:
    """Convert a file URI reported by Spark to Hadoop's path format."""
    return unquote(uri).replace(":///", ":/", 1)


def require_schema(spark: SparkSession, table: Table, path: str) -> None:
    """Raise `SchemaError` unless `path` has every column of `table` with the expected type.

    Missing Parquet columns are read as null, so a ledger without its lodgement references would
    be paid out a second time.
    """
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(path):
        raise SchemaError(f"table {table.name} not found at {path}")
    _require_columns(spark, table, path, fs.modified_at(path))


@lru_cache(maxsize=256)
def _require_columns(
    spark: SparkSession, table: Table, path: str, modified_at: int
) -> None:
    """Validate column names and types. `modified_at` is used only as part of the cache key."""
    actual_types = {
        field.name: field.dataType for field in spark.read.parquet(path).schema
    }
    if spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled") == "false":
        # With NTZ inference disabled, Spark reports every timestamp as timezone-aware.
        actual_types |= {
            name: TIME
            for name, dtype in actual_types.items()
            if dtype == TimestampType()
        }
    for field in table.schema:
        if field.name not in actual_types:
            raise SchemaError(f"table {table.name} lacks the column {field.name}")
        if actual_types[field.name] != field.dataType:
            raise SchemaError(
                f"{table.name}.{field.name} is {actual_types[field.name].simpleString()},"
                f" not {field.dataType.simpleString()}"
            )


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.selectExpr(
        *(
            (
                f"nullif({field.name}, '') AS {field.name}"
                if field.dataType == TEXT
                else field.name
            )
            for field in df.schema
        )
    )


def conform_to_schema(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Cast `df` to the table's schema, followed by `extra_cols`. Missing columns become null."""
    input_cols = set(df.columns)
    if unknown_cols := input_cols - {*table.columns, *extra_cols}:
        raise SchemaError(
            f"table {table.name} has no column {', '.join(sorted(unknown_cols))}"
        )
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in input_cols else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.schema
        ),
        *extra_cols,
    )
