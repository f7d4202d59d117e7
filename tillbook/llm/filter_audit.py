"""Audit document filter overlap by counting what each filter removes in every possible order.

The texts are read once. Each document is reduced to a bitmask of the filters that it fails, and
documents are counted per mask. Only those counts are then aggregated over the array of all
orders, using higher-order SQL functions, so the number of orders adds no per-document cost.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.texts import WORD
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialise

# Capped because the orders are a literal in the query plan, sent to every task, and a part's mask
# counts are merged in a single row. Six filters give 720 orders and 64 masks.
MAX_FILTERS = 6

_COUNTS = ("kept", "removed", "redundant", "unique_fails")


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that rejects a document if one with a smaller `doc_id` has the same `content`."""

    content: Column


def text_filters(
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_uppercase_percent: int = 2,
    symbol_pattern: str = "[#$%&*|]",
) -> list[Column | DuplicateFilter]:
    """Build five common `text` filters: length, repetition, uppercase, symbols and duplicates.

    Null text is treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    word_count, distinct_count = (
        F.size(array).cast("long") for array in (words, F.array_distinct(words))
    )
    uppercase_count = F.octet_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    return [
        word_count < min_words,
        100 * distinct_count < min_distinct_percent * word_count,
        100 * uppercase_count > max_uppercase_percent * F.length(text).cast("long"),
        text.rlike(symbol_pattern),
        DuplicateFilter(text),
    ]


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    part: Column,
    labels: DataFrame | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per corpus `part`, `filter_order` and 1-based `step`, with its `filter`.

    `filters` maps names to failure conditions; `filter_order` is those names joined by
    `separator`. Each row has these document counts for its part:

        kept          remaining after this step
        removed       removed by this step
        redundant     failing this filter, but removed by an earlier step
        unique_fails  failing only this filter
        <label>_lost  removed by this step, per boolean column of `labels` other than `doc_id`
        shapley       this filter's `removed`, summed over all orders

    A null condition passes, a null part becomes "", and duplicates are detected across all parts.
    Every row is counted, even if repeated. Rows sharing an id are not duplicates of each other, and
    null ids are excluded from duplicate detection. An id has a label if any of its rows in `labels`
    does. Texts are never truncated, other columns are ignored, and empty input gives no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit of all orders takes 1 to {MAX_FILTERS} filters")
    label_names = (
        [name for name in labels.columns if name != "doc_id"] if labels else []
    )
    mask_counts = count_by_failure_mask(
        docs, list(filters.values()), part, labels, label_names
    )
    steps = aggregate_filter_orders(mask_counts, len(filters), len(label_names))
    filter_names = F.array(*map(F.lit, filters))
    return steps.select(
        "part",
        F.array_join(
            F.transform("bits", lambda bit: filter_names[bit]), separator
        ).alias("filter_order"),
        "step",
        *_COUNTS,
        *(
            F.col(f"lost_{n}").alias(f"{name}_lost")
            for n, name in enumerate(label_names)
        ),
        "shapley",
        filter_names[F.col("bit")].alias("filter"),
    )


def compute_order_costs(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the total `cost` of each `filter_order` over all parts, sorted by cost, then name.

    All orders keep the same documents, but a filter incurs its per-document cost only for those
    that reach it. Filters missing from `costs` have zero cost.
    """
    cost_map = F.create_map(*(F.lit(item) for pair in costs.items() for item in pair))
    unit_cost = F.coalesce(
        cost_map.cast("map<string, double>")[F.col("filter")], F.lit(0.0)
    )
    total_cost = F.sum((F.col("kept") + F.col("removed")) * unit_cost).alias("cost")
    return audit.groupBy("filter_order").agg(total_cost).orderBy("cost", "filter_order")


def count_by_failure_mask(
    docs: DataFrame,
    filters: Sequence[Column | DuplicateFilter],
    part: Column,
    labels: DataFrame | None = None,
    label_names: Sequence[str] = (),
) -> DataFrame:
    """Count `documents` per `part` and failure `mask`, with per-label counts in `marked_<n>`."""
    dedup_filters = {
        bit: rule
        for bit, rule in enumerate(filters)
        if isinstance(rule, DuplicateFilter)
    }
    predicate_bits = (
        _failure_bit(rule, bit)
        for bit, rule in enumerate(filters)
        if bit not in dedup_filters
    )
    df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        sum(predicate_bits, F.lit(0)).alias("mask"),
        *(
            _digest(rule.content).alias(f"digest_{bit}")
            for bit, rule in dedup_filters.items()
        ),
    )
    df = materialised = materialise(df, "filter-masks")
    for bit in dedup_filters:
        duplicate_groups = (
            materialised.groupBy(f"digest_{bit}")
            .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
            .filter("first_id < last_id")
        )
        df = lookup(
            df,
            materialise(duplicate_groups.drop("last_id"), "originals"),
            f"digest_{bit}",
        )
        duplicate_bit = _failure_bit(F.col("doc_id") > F.col("first_id"), bit)
        df = df.withColumn("mask", F.col("mask") + duplicate_bit).drop(
            "first_id", f"digest_{bit}"
        )
    label_cols = [f"marked_{n}" for n in range(len(label_names))]
    if label_cols:
        labels_by_id = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
            *(
                F.bool_or(name).alias(alias)
                for name, alias in zip(label_names, label_cols)
            )
        )
        df = lookup(df, labels_by_id, "doc_id", sample_from=materialised)
    return df.groupBy("part", "mask").agg(
        F.count("*").alias("documents"),
        *(F.count_if(name).alias(name) for name in label_cols),
    )


def aggregate_filter_orders(
    mask_counts: DataFrame, filter_count: int, label_count: int = 0
) -> DataFrame:
    """Aggregate the output of `count_by_failure_mask` per `part`, order of `bits` and `step`.

    Each mask produces one struct per order and step, weighted by its document count. These arrays
    are then summed element-wise within each part.
    """
    orders = F.from_json(
        F.lit(str([list(order) for order in permutations(range(filter_count))])),
        "array<array<int>>",
    )
    count_cols = [*_COUNTS, *(f"lost_{n}" for n in range(label_count))]

    def add_counts(left: Column, right: Column) -> Column:
        sums = ((left[name] + right[name]).alias(name) for name in count_cols)
        return F.struct(left["bit"].alias("bit"), *sums)

    def sum_removed(bit: int) -> Column:
        filter_steps = F.filter("steps", lambda step: step["bit"] == bit)
        return F.aggregate(
            filter_steps, F.lit(0).cast("long"), lambda acc, step: acc + step["removed"]
        )

    step_counts = F.flatten(
        F.transform(
            orders, lambda order: _build_step_counts(order, count_cols, label_count)
        )
    )
    merged = F.aggregate(
        F.slice("cells", 2, 1 << filter_count),
        F.col("cells")[0],
        lambda acc, steps: F.zip_with(acc, steps, add_counts),
    )
    return (
        mask_counts.select("part", step_counts.alias("steps"))
        .groupBy("part")
        .agg(F.collect_list("steps").alias("cells"))
        .select("part", merged.alias("steps"))
        .withColumn("shapley", F.array(*map(sum_removed, range(filter_count))))
        .select("part", "shapley", F.posexplode("steps").alias("place", "figures"))
        .select(
            "part",
            orders[F.expr(f"place DIV {filter_count}")].alias("bits"),
            (F.col("place") % filter_count + 1).alias("step"),
            "figures.*",
            F.col("shapley")[F.col("figures.bit")].alias("shapley"),
        )
    )


def _build_step_counts(
    order: Column, count_cols: list[str], label_count: int
) -> Column:
    """Build the array of per-step counts for one failure mask and one filter order."""
    mask = F.col("mask")
    doc_count = F.col("documents")

    def apply_filter(state: Column, bit: Column) -> Column:
        fails = F.getbit(mask, bit) == 1
        is_removed = fails & state["is_left"]
        is_kept = ~fails & state["is_left"]
        weighted_conditions = [
            (is_kept, doc_count),
            (is_removed, doc_count),
            (fails & ~state["is_left"], doc_count),
            (fails & (F.bit_count(mask) == 1), doc_count),
            *((is_removed, F.col(f"marked_{n}")) for n in range(label_count)),
        ]
        counts = (
            F.when(*term).otherwise(0).alias(name)
            for name, term in zip(count_cols, weighted_conditions)
        )
        steps = F.array_append(state["steps"], F.struct(bit.alias("bit"), *counts))
        return F.struct(is_kept.alias("is_left"), steps.alias("steps"))

    step_type = f"struct<bit: int, {', '.join(f'{name}: long' for name in count_cols)}>"
    empty_steps = F.array().cast(f"array<{step_type}>")
    initial_state = F.struct(F.lit(True).alias("is_left"), empty_steps.alias("steps"))
    return F.aggregate(order, initial_state, apply_filter, lambda state: state["steps"])


def _failure_bit(fails: Column, bit: int) -> Column:
    return F.when(fails, 1 << bit).otherwise(0)


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content.cast("string"), 256))
