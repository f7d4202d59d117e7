"""Mix sources to target weights, fitting each budget exactly by subset sum on document lengths."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.selection import repeat_rows
from tillbook.llm.texts import word_count
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import (
    RunningAggregate,
    with_row_numbers,
    with_running_totals,
)
from tillbook.sources.scratch import materialise


def measure_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each document's `doc_id`, `source`, `digest` and `size` (word count by default).

    This is the only pass over the texts, and they are never truncated. A null text or size counts
    as 0, and other columns are ignored.
    """
    size = word_count(F.col("text")) if size is None else size
    sizes = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        _digest().alias("digest"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
    )
    return materialise(sizes, "sizes")


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = materialise(sizes.select("source").distinct(), "sources")
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return with_row_numbers(sources, ["source"], "rank").select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    knapsack_size: int = 65_536,
) -> DataFrame:
    """Add `source_size`, `target`, `copies` and `taken` to the output of `measure_documents`.

    A budget of `budget_ratio` times the corpus size is allocated by `weights` (`source`, `weight`).
    Each source is capped at `max_epochs` times its size, and the excess is redistributed to the
    others. A source contributes as many full epochs as fit its target. For the remainder,
    `fit_budget` sets a quota per document length, and a hash seeded with `seed` selects the rows.

    Null is treated as a regular source. Sources without a positive weight get no budget, and
    duplicate weight entries are summed. Documents of size 0 are included only in full epochs.
    Duplicate rows count as separate documents. The result is independent of partitioning, and empty
    input returns an empty result.
    """
    # Wrap the join key in a struct to make the join null-safe.
    sizes = sizes.withColumn("group", F.struct("source"))
    length_counts = materialise(sizes.groupBy("group", "size").count(), "lengths")
    targets = _compute_source_targets(length_counts, weights, budget_ratio, max_epochs)

    def compute_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        source_size = source["source_size"][0].as_py()
        target = round(source["target"][0].as_py())
        epochs, budget = divmod(target, source_size) if source_size else (0, 0)
        extra = fit_budget(
            source["size"].to_numpy(),
            source["count"].to_numpy(),
            budget,
            knapsack_size,
            seed,
        )
        source = source.append_column("epochs", [np.full(len(source), epochs)])
        return source.append_column("extra", [extra])

    # Groups stay small: one row per distinct length, and n lengths require about n * n / 2 words.
    histogram = length_counts.join(targets, "group")
    schema = histogram.selectExpr("*", "size AS epochs", "size AS extra").schema
    quotas = materialise(
        histogram.groupBy("group").applyInArrow(compute_quotas, schema), "quotas"
    )

    hashed = sizes.drop("group").withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "digest")
    )
    ranked = with_row_numbers(hashed, ["draw"], "rank", per=["source", "size"])
    ranked = ranked.withColumn("group", F.struct("source"))
    return (
        lookup(ranked, quotas, ["group", "size"], "inner", sample_from=sizes)
        .withColumn("copies", F.expr("epochs + IF(rank <= extra, 1, 0)"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "source",
            "digest",
        )
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of `docs` by its copy count from `mix_sources`, preserving all columns."""
    copy_counts = mix.groupBy("doc_id", "digest").agg(F.sum("copies").alias("copies"))
    return repeat_rows(docs, _digest(), copy_counts)


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    knapsack_size: int,
    seed: int = 0,
) -> np.ndarray:
    """Return per-length document quotas, up to `counts`, whose total size is closest to `budget`.

    All but about `knapsack_size` of the budget is allocated proportionally, which preserves the
    length distribution and bounds the DP table. The remainder is solved as a bounded knapsack.
    """
    rng = np.random.default_rng(seed)
    pro_rata_budget = max(budget - knapsack_size, 0)
    expected = (
        counts
        * (lengths > 0)
        * min(pro_rata_budget / max(int(lengths @ counts), 1), 1.0)
    )
    quotas = expected.astype(np.int64)
    # Randomly round quotas up, weighted by their fractional parts, within the pro rata budget.
    fractions = expected - quotas
    candidates = np.flatnonzero(fractions)
    candidates = candidates[
        np.argsort(rng.random(len(candidates)) / fractions[candidates])
    ]
    slack = pro_rata_budget - int(lengths @ quotas)
    quotas[candidates[np.cumsum(lengths[candidates]) <= slack]] += 1
    return quotas + _nearest_subset_sum(
        lengths, counts - quotas, budget - int(lengths @ quotas), rng
    )


def _nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total length is closest to `budget`, preferring the lower on ties.

    Reachable sums are tracked in a bitset, where bit n represents a sum of n.
    """
    range_mask = (2 << (2 * budget)) - 1
    reachable, steps = 1, []
    for index, count in rng.permutation(
        _binary_split_counts(lengths, counts, 2 * budget)
    ).tolist():
        if reachable >> budget & 1:
            break
        steps.append((index, count, reachable))
        reachable |= (reachable << count * int(lengths[index])) & range_mask

    total = (reachable & ((2 << budget) - 1)).bit_length() - 1
    if upper_sums := reachable >> budget:
        excess = (upper_sums & -upper_sums).bit_length() - 1
        total = budget + excess if excess < budget - total else total
    selected = np.zeros(len(lengths), np.int64)
    for index, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[index] += count
            total -= count * int(lengths[index])
    return selected


def _binary_split_counts(
    lengths: np.ndarray, counts: np.ndarray, limit: int
) -> list[tuple[int, int]]:
    """Split each length's count into chunks of 1, 2, 4, ... that can form any smaller count."""
    chunks = []
    for index in np.flatnonzero(lengths > 0).tolist():
        remaining = int(min(counts[index], limit // lengths[index]))
        chunk_size = 1
        while remaining > 0:
            chunks.append((index, min(chunk_size, remaining)))
            remaining = remaining - chunk_size
            chunk_size = chunk_size * 2
    return chunks


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and its water-filling target, `min(weight * level, cap)`.

    Sources saturate in order of cap / weight. Assuming the first k are capped gives a candidate
    level for each k. The highest is the level at which redistributing the excess converges.
    """
    weights = weights.groupBy(F.struct("source").alias("group")).agg(
        F.sum("weight").alias("given")
    )
    sources = (
        length_counts.groupBy("group")
        .agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
        .join(weights, "group", "left")
        .selectExpr(
            "group", "source_size", "CAST(greatest(given, 0) AS double) AS weight"
        )
        .withColumn("cap", F.col("source_size") * max_epochs)
    )
    sources = materialise(sources, "sources")
    corpus_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).head()
    cumulative = with_running_totals(
        sources.filter("weight > 0").selectExpr(
            "cap / weight AS full_at", "cap", "weight"
        ),
        ["full_at"],
        caps=RunningAggregate("cap"),
        weights=RunningAggregate("weight"),
    )
    budget_left = budget_ratio * (corpus_size or 0) - (F.col("caps") - F.col("cap"))
    weight_left = F.lit(total_weight) - (F.col("weights") - F.col("weight"))
    level = (
        cumulative.agg(F.max(budget_left / F.greatest(weight_left, "weight"))).head()[0]
        or 0.0
    )
    target = F.least(F.col("weight") * level, F.col("cap").cast("double"))
    return sources.select("group", "source_size", target.alias("target"))


def _digest() -> Column:
    return F.xxhash64("source", F.isnull("source"), "text")
