"""Builders for small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the operators use for their intermediate and output columns.
COLLIDING_COLUMNS = (
    "row key digest draw score label size length offset rank copies fingerprint component_id"
    " shard pool piece features verdict rejected retries new tile cell group count"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 345 !?",
    "x",
    "a b \x00 \U0001f600 İß  é",
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, the `extra_ddl` columns and `COLLIDING_COLUMNS`."""
    return with_colliding_columns(
        spark.createDataFrame(rows, f"doc_id long, text string{extra_ddl}")
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], dtype: str = "double"
) -> DataFrame:
    return with_colliding_columns(
        spark.createDataFrame(list(rows), f"vec_id long, embedding array<{dtype}>")
    )


def with_colliding_columns(rows: DataFrame) -> DataFrame:
    return rows.coalesce(3).withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMNS}
    )


def prose(
    seed: int, words: int, syllables: str = "ta ne ri so lu mi ka do pe fu"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    word_list = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (" ".join(word_list[start : start + 9]) for start in range(0, words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)
