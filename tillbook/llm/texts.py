"""Word-level text utilities and Arrow UDF helpers that process texts in size-bounded batches."""

import sys
from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD = r"[^\x20\x09-\x0D]+"

_UNUSUAL_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_CHUNK_BYTES = 4 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def utf8(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words by their separators to avoid materialising them. Null counts as 0."""
    normalised = F.trim(F.regexp_replace(text, _UNUSUAL_SPACE, " "))
    num_spaces = F.octet_length(normalised) - F.octet_length(
        F.replace(normalised, F.lit(" "))
    )
    return F.coalesce(num_spaces + (normalised != "").cast("int"), F.lit(0)).cast(
        "long"
    )


def apply_text_udf(
    func: Callable[[list[bytes]], Iterable], return_type: str, text: Column
) -> Column:
    """Apply `func` as an Arrow UDF mapping a chunk of texts to one `return_type` value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value for chunk in chunks(texts) for value in func(chunk)], arrow_type
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a filter and run it twice.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()(utf8(text))


def chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Yield lists of consecutive whole texts, flushing each once it reaches `chunk_bytes`."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py())
        size += len(chunk[-1])
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of `width` items. The high bits are best mixed."""
    num_windows = max(len(items) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes += items[offset : offset + num_windows]
        hashes *= _ODD_MULTIPLIER
    return hashes


def offsets_from_lengths(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def decoded(text: bytes) -> str:
    """Decode UTF-8, substituting the replacement character for invalid bytes."""
    return text.decode(errors="replace")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def all_characters() -> np.ndarray:
    """Return all characters indexed by code point, for building character-class lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
