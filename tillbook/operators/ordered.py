"""Skew-tolerant window operations: lag, row numbers and running totals.

A standard window sends all rows of a key to one task, and one card may hold a third of the ledger.
Instead, rows are range-partitioned into *slices* using range bounds (`cuts`) from a size-limited
sample. Each row is salted with its slice ID, windows run per slice, and any state needed from
earlier slices is carried forward. Sampling affects only the partitioning, never the result.

Rows are sorted ascending with nulls last, by the named columns and then by all the others, so
only exact duplicates tie. The input is read several times and must be deterministic; pass a
scan or a materialised DataFrame.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.schemas import INT, build_schema
from tillbook.session import get_shuffle_partitions, get_slice_rows
from tillbook.sources.scratch import materialise

# Regardless of input size, these cap the sample at about a million rows. Anything broadcast or
# processed in a single window is limited to one row per slice.
_MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 16
# Assigning several slices to each partition balances partition sizes.
_SLICES_PER_PARTITION = 8
# Maximum array length used when regenerating duplicate rows from their count.
_COPIES_PER_BATCH = 65_536


class RunningAggregate(NamedTuple):
    """A running aggregate of the SQL expression `weight`, never null, partitioned by `per`.

    `fold` is the aggregate function, 'sum' or 'min'. Both have an initial value of 0.
    """

    weight: str = "1"
    per: Sequence[str] = ()
    fold: str = "sum"

    def combined(self, left: str, right: str) -> str:
        return f"{left} + {right}" if self.fold == "sum" else f"least({left}, {right})"


@dataclass(frozen=True)
class _Sliced:
    """Rows tagged with a `_slice` ID. The n-th bound in `cuts` is the last row of slice n."""

    rows: DataFrame
    cuts: Column | None = None
    slices: int = 1
    is_in_one_task: bool = False

    def shuffled(self, *extra_cols: str) -> DataFrame:
        """Return the rows partitioned by slice and `extra_cols`."""
        if self.is_in_one_task:
            return self.rows
        if self.cuts is None:
            return self.rows.repartition("_slice", *extra_cols)
        # An explicit partition count stops Spark from coalescing partitions of duplicate rows,
        # which compress so well that they look empty.
        num_partitions = min(
            get_shuffle_partitions(self.rows.sparkSession), self.slices
        )
        if extra_cols:
            return self.rows.repartition(num_partitions, "_slice", *extra_cols)
        return self.rows.repartitionById(num_partitions, "_slice")

    def cut_before(self) -> Column:
        return F.get(self.cuts, F.col("_slice") - 1)

    def cut_after(self) -> Column:
        return F.get(self.cuts, F.col("_slice"))


def with_previous(
    rows: DataFrame,
    per: Sequence[str],
    order_by: Sequence[str],
    *,
    distinct: bool = False,
) -> DataFrame:
    """Add `is_first` and a lagged `previous_<column>` for each non-key column, grouped by `per`.

    If `distinct` is set, duplicate rows are dropped.
    """
    sort_cols = _sort_columns(rows, [*per, *order_by])
    value_cols = sort_cols[len(per) :]
    sliced = _slice(rows, sort_cols)

    # The leading hash lets Spark's sort resolve most comparisons from its 8-byte prefix.
    partition_key = ", ".join(["_slice", *per])
    window = f"OVER (PARTITION BY xxhash64({partition_key}), {partition_key} ORDER BY {_nulls_last(value_cols)})"
    lagged = sliced.shuffled(*per).selectExpr(
        "*",
        f"lag(false, 1, true) {window} AS is_first",
        *(f"lag({name}) {window} AS previous_{name}" for name in value_cols),
    )
    if sliced.cuts is not None:
        # The predecessor of a slice's first row is the upper bound of the previous slice.
        continues_group = _same_key("_cut", per)
        boundary_updates = {
            f"previous_{name}": F.expr(
                f"IF({continues_group}, _cut.{name}, previous_{name})"
            )
            for name in value_cols
        }
        boundary_updates["is_first"] = F.expr(f"is_first AND NOT ({continues_group})")
        lagged = lagged.withColumn(
            "_cut", F.when(F.col("is_first"), sliced.cut_before())
        )
        lagged = lagged.withColumns(boundary_updates)
    if distinct:
        is_duplicate = " AND ".join(
            f"{name} <=> previous_{name}" for name in value_cols
        )
        lagged = lagged.filter(f"is_first OR NOT ({is_duplicate})")
    return lagged.drop("_slice", "_cut")


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[str],
    stored_rows: int | None = None,
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each named running aggregate, inclusive of the current row.

    Each aggregate's `per` must be a prefix of `order_by`. If exactly these rows were just stored,
    pass their row count as `stored_rows` to avoid a count job.
    """
    sort_cols = _sort_columns(rows, order_by)
    if any(list(agg.per) != sort_cols[: len(agg.per)] for agg in aggregates.values()):
        raise ValueError(
            "a running total can only restart with the leading sort columns"
        )
    sliced = _slice(rows, sort_cols, stored_rows)

    def build_window_expr(agg: RunningAggregate) -> str:
        window = (
            f"PARTITION BY {', '.join(['_slice', *agg.per])}"
            f" ORDER BY {_nulls_last(sort_cols)} ROWS UNBOUNDED PRECEDING"
        )
        return agg.combined(f"{agg.fold}({agg.weight}) OVER ({window})", "0")

    running_totals = sliced.shuffled().selectExpr(
        "*",
        *(f"{build_window_expr(agg)} AS {name}" for name, agg in aggregates.items()),
    )
    if sliced.cuts is not None:
        adjusted_totals = {
            name: F.expr(
                agg.combined(
                    name, f"IF({_same_key('_cut', agg.per)}, _carried_{name}, 0)"
                )
            )
            for name, agg in aggregates.items()
        }
        running_totals = (
            running_totals.join(
                F.broadcast(_slice_offsets(sliced, aggregates)), "_slice", "left"
            )
            .withColumn("_cut", sliced.cut_before())
            .withColumns(adjusted_totals)
        )
    return running_totals.select(*rows.columns, *aggregates)


def with_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    per: Sequence[str] = (),
    stored_rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers, starting from 1 within each `per` group."""
    return with_running_totals(
        rows, [*per, *order_by], stored_rows, **{output_col: RunningAggregate(per=per)}
    )


def with_stock(
    rows: DataFrame, per: Sequence[str], order_by: Sequence[str], delta: str
) -> DataFrame:
    """Add `stock`, the running balance of `delta` over preceding rows, floored at 0 at each step.

    This equals the cumulative sum minus its running minimum. `order_by` must not have ties.
    """
    inclusive_sums = with_running_totals(
        rows, [*per, *order_by], _sum=RunningAggregate(delta, per)
    )
    exclusive_sums = materialise(
        inclusive_sums.withColumn("_sum", F.expr(f"_sum - ({delta})")), "running-sums"
    )
    running_mins = with_running_totals(
        exclusive_sums, [*per, *order_by], _lowest=RunningAggregate("_sum", per, "min")
    )
    return running_mins.selectExpr(*rows.columns, "_sum - _lowest AS stock")


def repeated(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row `count_col` times, exploding in batches to limit memory use."""
    return (
        rows.filter(F.col(count_col) > 0)
        .withColumn(
            count_col,
            F.expr(f"explode(sequence({count_col}, 1, -{_COPIES_PER_BATCH}))"),
        )
        .withColumn(
            count_col,
            F.expr(f"explode(sequence(1, least({count_col}, {_COPIES_PER_BATCH})))"),
        )
        .drop(count_col)
    )


def _slice_offsets(
    sliced: _Sliced, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the running aggregates carried into each slice for the key at its lower bound.

    No other key can span the boundary between two slices, so there is one row per slice.
    """
    partial_aggs = (
        sliced.rows.withColumn("_cut", sliced.cut_after())
        .groupBy("_slice")
        .agg(
            *(
                F.expr(
                    f"{agg_func}(IF({_same_key('_cut', per)}, {value_expr}, 0)) AS {name}"
                )
                for name, (value_expr, per, agg_func) in aggregates.items()
            )
        )
        .withColumn("_cut", sliced.cut_after())
    )

    def build_offset_col(name: str, agg: RunningAggregate) -> Column:
        window = Window.partitionBy(*(f"_cut.{key}" for key in agg.per)).orderBy(
            "_slice"
        )
        return F.expr(f"{agg.fold}({name})").over(window).alias(f"_carried_{name}")

    next_slice = (F.col("_slice") + 1).alias("_slice")
    return partial_aggs.select(
        next_slice, *(build_offset_col(name, agg) for name, agg in aggregates.items())
    )


def _slice(
    rows: DataFrame, sort_cols: list[str], stored_rows: int | None = None
) -> _Sliced:
    # Structs sort nulls first, so prefix each value with an is-null flag to sort them last.
    key_fields = ", ".join(
        f"{name} IS NULL AS _no_{name}, {name}" for name in sort_cols
    )
    keyed = rows.withColumn("_key", F.expr(f"struct({key_fields})"))
    sort_keys = keyed.select("_key.*")
    bounds = _sample_range_bounds(
        sort_keys, sort_keys.count() if stored_rows is None else stored_rows
    )
    if bounds is None and stored_rows is not None:
        return _Sliced(
            rows.coalesce(1).withColumn("_slice", F.lit(0)), is_in_one_task=True
        )
    if not bounds:
        return _Sliced(rows.withColumn("_slice", F.lit(0)))

    spark = rows.sparkSession
    bounds_array = pa.ListArray.from_arrays([0, len(bounds)], _as_structs(bounds))
    bounds_df = spark.createDataFrame(
        pa.table({"cuts": bounds_array}), build_schema(cuts=ArrayType(sort_keys.schema))
    )
    if repeated_bounds := _find_repeated_bounds(bounds):
        schema = build_schema(_key=sort_keys.schema, _first_slice=INT, _slices=INT)
        hot_keys = F.broadcast(spark.createDataFrame(repeated_bounds, schema))
        regular_df = _assign_slices(
            keyed.join(hot_keys, "_key", "left_anti"), bounds_df.scalar(), len(bounds)
        )
        duplicates_df = _distribute_duplicates(
            keyed.join(hot_keys, "_key").drop("_key")
        )
        sliced = regular_df.union(duplicates_df.select(*regular_df.columns))
    else:
        sliced = _assign_slices(keyed, bounds_df.scalar(), len(bounds))
    return _Sliced(sliced, bounds_df.scalar(), len(bounds) + 1)


def _sample_range_bounds(sort_keys: DataFrame, row_count: int) -> pa.Table | None:
    """Return evenly spaced bounds from a sorted sample, or `None` if one slice is enough."""
    spark = sort_keys.sparkSession
    num_slices = min(
        row_count // get_slice_rows(spark),
        get_shuffle_partitions(spark) * _SLICES_PER_PARTITION,
        _MAX_SLICES,
    )
    if num_slices < 2:
        return None
    sample = sort_keys.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    ).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    stride = len(sample) // num_slices + 1
    return sample.take(pa.array(range(stride - 1, len(sample), stride), pa.int64()))


def _assign_slices(keyed: DataFrame, bounds: Column, num_bounds: int) -> DataFrame:
    """Replace `_key` with `_slice`, the number of bounds strictly less than the key.

    The binary search uses one projection per step so that it stays in generated code. Never
    filter on its result: predicate pushdown would inline each step into the next.
    """
    rows = keyed.withColumn("_slice", F.lit(0))
    for step in (1 << bit for bit in reversed(range(num_bounds.bit_length()))):
        exceeds_bound = F.get(bounds, F.expr(f"_slice | {step - 1}")) < F.col("_key")
        slice_id = F.col("_slice").bitwiseOR(F.when(exceeds_bound, step).otherwise(0))
        rows = rows.withColumn("_slice", slice_id)
    return rows.drop("_key")


def _find_repeated_bounds(bounds: pa.Table) -> pa.Table:
    """Return the bounds that occur more than once, each with its first slice and slice count."""
    numbered = bounds.append_column("_slice", pa.array(range(len(bounds))))
    repeated_bounds = (
        numbered.group_by(bounds.column_names)
        .aggregate([("_slice", "min"), ([], "count_all")])
        .filter(pc.field("count_all") > 1)
    )
    return pa.table(
        {
            "_key": _as_structs(repeated_bounds.select(bounds.column_names)),
            "_first_slice": repeated_bounds["_slice_min"],
            "_slices": repeated_bounds["count_all"],
        }
    )


def _distribute_duplicates(duplicates_df: DataFrame) -> DataFrame:
    """Distribute each frequent row's duplicates evenly across the slices it is the upper bound of.

    Duplicates are indistinguishable, so they are counted and then regenerated in each slice. Each
    bound was sampled from a different duplicate, so every slice gets at least one row.
    """
    slice_counts = (
        duplicates_df.groupBy(*duplicates_df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_nth", F.expr("explode(sequence(0, _slices - 1))"))
        .withColumn("_slice", F.expr("_first_slice + _nth"))
        .withColumn("_share", F.expr("(_copies + _nth) DIV _slices"))
    )
    return repeated(
        slice_counts.repartition(
            get_shuffle_partitions(duplicates_df.sparkSession), "_slice"
        ),
        "_share",
    )


def _as_structs(table: pa.Table) -> pa.StructArray:
    columns = [column.combine_chunks() for column in table.columns]
    return pa.StructArray.from_arrays(columns, table.column_names)


def _sort_columns(rows: DataFrame, leading_cols: Sequence[str]) -> list[str]:
    return [*leading_cols, *(name for name in rows.columns if name not in leading_cols)]


def _nulls_last(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} NULLS LAST" for name in columns)


def _same_key(bound_col: str, per: Sequence[str]) -> str:
    return " AND ".join(
        [
            f"{bound_col} IS NOT NULL",
            *(f"{bound_col}.{name} <=> {name}" for name in per),
        ]
    )
