"""A size-bounded Bloom filter that fits in every task, for pruning rows before a join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BitFilter:
    """Single-hash Bloom filter over 64-bit hashes. False positives increase as it fills."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame, max_bits: int = 1 << 28) -> "BitFilter":
        """Build a filter of at most `max_bits` (a power of two) from a single-column DataFrame."""
        masks_df = hashes_df.toDF("hash").selectExpr(
            f"pmod(shiftright(hash, 6), {max_bits // 64}) AS word",
            "shiftleft(1L, CAST(hash & 63 AS INT)) AS bits",
        )
        word_masks = (
            masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(
            min(2 << len(word_masks).bit_length(), max_bits // 64), np.int64
        )
        np.bitwise_or.at(
            words,
            word_masks["word"].to_numpy() % len(words),
            word_masks["bits"].to_numpy(),
        )
        return cls(words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self.words[hashes >> 6 & len(self.words) - 1] >> (hashes & 63) & 1 > 0

    def condition(self, spark: SparkSession, hash_col: Column) -> Column:
        """Return the `passes` membership test as a Column expression."""
        words_table = pa.table(
            {"words": pa.ListArray.from_arrays([0, len(self.words)], self.words)}
        )
        word_index = F.pmod(F.shiftright(hash_col, 6), len(self.words)).cast("int")
        word = F.get(spark.createDataFrame(words_table).scalar(), word_index)
        return F.getbit(word, F.pmod(hash_col, 64).cast("int")) == 1
