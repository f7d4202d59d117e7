"""A skew-tolerant many-to-one join that salts hot keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import get_shuffle_partitions, get_slice_rows

# Expected number of sampled rows per slice. A key is hot if its row count exceeds both one slice
# and half the average partition size.
_HITS_PER_SLICE = 10
# Only the hottest keys are salted. Any remaining skew is left to Spark's adaptive skew join
# handling.
_MAX_SALTED_KEYS = 256
_SALTS_PER_PARTITION = 4

# Hot keys cached by the semantic hash of the sampled plan. They affect how a join executes but
# never its result, so stale entries are safe.
_hot_key_cache: dict[int, dict[int, int]] = {}
_MAX_CACHED_PLANS = 1_024


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    sample_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, using an inner, left, semi or anti join.

    If `lookup_df` is within the session's broadcast threshold, it is joined directly. Otherwise,
    hot keys (including null) are salted and their lookup rows are replicated once per salt.
    `sample_from` is a cheaper DataFrame with the same join keys, used to detect hot keys.

    Spark estimates a stored table's size from its compressed size. Disable `may_broadcast` for a
    table that is much larger in memory, so that each task holds only its own partition of it.
    """
    if how not in {"inner", "left", "left_semi", "left_anti"}:
        raise ValueError(f"a {how} join would show the repeated rows of the table")
    join_keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (
        {}
        if may_broadcast and fits_broadcast(lookup_df)
        else _find_hot_keys(sample_from or df, join_keys)
    )
    if not may_broadcast:
        lookup_df = lookup_df.hint("shuffle_hash")
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)

    num_salts = min(
        max(hot_keys.values()),
        get_shuffle_partitions(df.sparkSession) * _SALTS_PER_PARTITION,
    )
    is_hot = F.xxhash64(*join_keys).isin(list(hot_keys))
    # Hashing the input partition ID spreads even duplicate rows. Unlike a random salt, this one
    # is stable across task retries.
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    salt = F.when(is_hot, row_salt).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        df.withColumn("_salt", salt)
        .join(lookup_df.withColumn("_salt", exploded_salts), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def null_safe_anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the rows of `left_df` with no null-safe match in `right_df`, keeping duplicates."""
    row_struct = F.struct(*left_df.columns).alias("_row")
    right_structs = right_df.select(*left_df.columns).distinct().select(row_struct)
    return lookup(
        left_df.select(row_struct), right_structs, "_row", "left_anti"
    ).select("_row.*")


def fits_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Check whether `df`'s estimated size, multiplied by `times`, fits the broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() * times
        <= threshold
    )


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> dict[int, int]:
    """Map the hash of each hot key to the estimated number of slices its rows would fill."""
    spark = df.sparkSession
    fraction = min(1.0, _HITS_PER_SLICE / get_slice_rows(spark))
    sample = df.select(F.xxhash64(*join_keys).alias("key")).sample(fraction, seed=0)
    plan_hash = sample.semanticHash()
    if (hot_keys := _hot_key_cache.get(plan_hash)) is None:
        counts_df = (
            sample.rollup("key").count().filter(F.col("count") > _HITS_PER_SLICE)
        )
        key_counts = dict(
            counts_df.orderBy(F.desc("count")).limit(_MAX_SALTED_KEYS + 1).collect()
        )
        samples_per_partition = key_counts.pop(None, 0) / get_shuffle_partitions(spark)
        hot_keys = {
            key: ceil(n / _HITS_PER_SLICE)
            for key, n in key_counts.items()
            if 2 * n > samples_per_partition
        }
        if len(_hot_key_cache) >= _MAX_CACHED_PLANS:
            _hot_key_cache.clear()
        _hot_key_cache[plan_hash] = hot_keys
    return hot_keys
