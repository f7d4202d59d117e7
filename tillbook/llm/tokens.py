"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator
from itertools import batched, chain, pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.texts import offsets_from_lengths, utf8

Batches = Iterator[pa.RecordBatch]

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_PIECE_COLUMNS = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)
_PIECES_PER_BATCH = 500

# Deduplicating words over a larger chunk leaves less text to encode. All other work runs on small
# slices to keep task memory low.
_SHARED_BYTES = 12 << 20
_SLICE_BYTES = 1 << 19
_WORDS_PER_CALL = 1_000
# tiktoken's regex matching fails on extremely long words.
_FAST_CALL_BYTES = 1 << 16
# The pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of vocabulary file `name` in `directory`, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return Path(directory, name)


def token_pieces(
    docs: DataFrame, tokenizer_path: Path, end_id: int, piece_tokens: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into pieces of at most `piece_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids`, which holds little-endian
    unsigned 32-bit integers. Only a document's first piece can be short. `tokenizer_path` is a
    `tokenizers` library file; it is read on the driver and shipped with the job.

    A null or empty text produces only the end id. Every row is treated as a document, even if its
    id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    return document_texts(docs).mapInArrow(
        make_partition_tokenizer(tokenizer_path, end_id, piece_tokens), PIECES_SCHEMA
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and valid UTF-8 `text` bytes as input for the partition tokenizer."""
    text = utf8(F.make_valid_utf8(F.col("text")))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def make_partition_tokenizer(
    tokenizer_path: Path, end_id: int, piece_tokens: int
) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function that `token_pieces` applies to each partition."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            text_chunks = _slices(batch["text"], _SHARED_BYTES)
            encoded = chain.from_iterable(map(encoder.encode, text_chunks))
            pieces = (
                (doc_id, *piece)
                for ids, doc_id in zip(encoded, batch["doc_id"].to_pylist())
                for piece in _split_into_pieces(
                    np.append(ids, end_id).astype(ID_TYPE), piece_tokens
                )
            )
            for rows in batched(pieces, _PIECES_PER_BATCH):
                yield pa.record_batch(
                    list(map(list, zip(*rows))), schema=_PIECE_COLUMNS
                )

    return tokenize_partition


def _split_into_pieces(
    ids: np.ndarray, piece_tokens: int
) -> Iterator[tuple[int, int, int, bytes]]:
    first_length = (len(ids) - 1) % piece_tokens + 1
    for piece, (start, end) in enumerate(
        pairwise([0, *range(first_length, len(ids) + 1, piece_tokens)])
    ):
        yield piece, start, end - start, ids[start:end].tobytes()


class Encoder:
    """Faster encoder that produces the same ids as the tokenizer, without adding special tokens.

    Plain byte-level BPE never merges across a word's leading space, so each distinct word in a
    chunk is encoded once, by `tiktoken` with the same merges. Other tokenizers fall back to
    encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._tokenizer = None
        config = json.loads(tokenizer_json)
        self._added = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        self._fast = None
        if _is_plain_byte_level(config):
            ranks = _byte_ranks(config["model"]["vocab"], self._added)
            self._fast = tiktoken.Encoding(
                "byte-level",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            # A byte-level vocabulary represents each byte as one character.
            vocabulary = config["model"]["vocab"] | self._added
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in the binary array `texts`."""
        if not self._fast or not pc.sum(pc.binary_length(texts)).as_py():
            yield from (self._ids(text.as_py()) for text in texts)
            return
        words, text_ends_by_slice = zip(
            *(_words(chunk.to_pylist()) for chunk in _slices(texts, _SLICE_BYTES))
        )
        words = pa.chunked_array(words).dictionary_encode().chunks
        ids_by_word = self._encode_words(words[0].dictionary)
        offset = 0
        word_indices = pa.chunked_array([chunk.indices for chunk in words])
        for text_ends in text_ends_by_slice:
            ids = ids_by_word.take(
                word_indices.slice(offset, text_ends[-1]).combine_chunks()
            )
            yield from np.split(
                ids.values.to_numpy(), ids.offsets.to_numpy()[text_ends[:-1]]
            )
            offset += text_ends[-1]

    def _encode_words(self, words: pa.BinaryArray) -> pa.LargeListArray:
        """Encode words in batches, then split the ids by word using token byte lengths."""
        starts = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
        joined = words.buffers()[2].to_pybytes()[: starts[-1]]
        # Words can share a call only if the pre-tokenizer would split them at the same boundary.
        can_batch = np.isin(starts, _word_starts(joined, starts[:0]), kind="table")
        can_batch[:-1] &= np.diff(starts) > 1
        can_batch[::_WORDS_PER_CALL] = False
        batch_bounds = pairwise(starts[~can_batch].tolist())
        ids = np.concatenate(
            [self._ids(joined[start:end]) for start, end in batch_bounds]
        )
        offsets = np.searchsorted(offsets_from_lengths(self._token_bytes[ids]), starts)
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _ids(self, text_bytes: bytes) -> np.ndarray:
        text = text_bytes.decode()
        has_no_added_tokens = not any(token in text for token in self._added)
        if self._fast and has_no_added_tokens and len(text_bytes) <= _FAST_CALL_BYTES:
            return self._fast.encode_to_numpy(text)
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _byte_ranks(
    vocabulary: dict[str, int], added_tokens: dict[str, int]
) -> dict[bytes, int]:
    """Map token bytes to ranks. The vocabulary stores visible bytes as is, others from U+0100."""
    escaped_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    )
    byte_decoder = dict(enumerate(escaped_bytes, 0x100))
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }


def _slices(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Return zero-copy slices of whole texts, each roughly `target_bytes` or smaller."""
    starts = offsets_from_lengths(pc.binary_length(texts).to_numpy())
    slice_ids = starts[:-1] * ceil(starts[-1] / target_bytes) // (starts[-1] + 1)
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (texts[start:end] for start, end in pairwise([*slice_starts, len(texts)]))


def _words(texts: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all words with their leading spaces, and the word index at which each text ends."""
    joined = b"".join(texts)
    text_starts = offsets_from_lengths([len(text) for text in texts])
    starts = _word_starts(joined, text_starts).astype(np.int32)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)
    return words, np.searchsorted(starts, text_starts[1:])


def _word_starts(joined: bytes, extra_starts: np.ndarray) -> np.ndarray:
    """Return `extra_starts` and the offsets of spaces not followed by whitespace, sorted."""
    data = np.frombuffer(joined, np.uint8)
    is_non_space = np.arange(256) > ord(" ")
    is_non_space[_WIDE_SPACE_LEADS] = False
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & is_non_space[data[1:]]
    is_start[extra_starts] = True
    return np.flatnonzero(is_start)


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE with token ids in merge order."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if "merges" not in model or model.get("dropout") or config.get("normalizer"):
        return False
    added_tokens = config.get("added_tokens", [])
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), 0)
        for pair in model["merges"]
    ]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and merge_ids == sorted(set(merge_ids))
        and len(model["vocab"].keys() - {token["content"] for token in added_tokens})
        == 256 + len(merge_ids)
        and all(
            token["content"].isascii() and " " not in token["content"]
            for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )
