"""Train toxic and ordinary Zstandard dictionaries and compare compressed sizes under each.

Zstandard's built-in trainer picks segments that cover a corpus's most frequent substrings. Most
of a toxic document is ordinary text, so the resulting dictionaries would differ only by noise.
This module instead covers substrings that are frequent in toxic texts and rare in ordinary ones.
The ordinary dictionary then collects the false positives: ordinary passages that the toxic content
would also compress. Toxic texts contain such passages too, so they are appended to the toxic
dictionary, and a window with no toxic content compresses to exactly the same size under both.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log

import numpy as np
import zstandard

from tillbook.llm.texts import offsets_from_lengths, decoded

# Zstandard ignores shorter matches, and longer substrings are effectively unique.
_SHORTEST_MATCH, _LONGEST_STRING = 6, 64
_MIN_ODDS_RATIO = 30
# Cap the substrings each text contributes so that near-duplicates cannot fill a dictionary.
_STRINGS_PER_TEXT = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Zstandard stores very short input uncompressed. This padding forces compression.
_PADDING = bytes(24)
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    """Tokenize text into lowercase words, dropping ASCII punctuation."""
    return decoded(text).lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of both dictionaries and the window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int


class CompressionScorer:
    """Scores windows and passages by their compressed size under both dictionaries."""

    def __init__(self, dictionaries: CompressionDictionaries) -> None:
        self._toxic = _Compressor(dictionaries.toxic)
        self._ordinary = _Compressor(dictionaries.ordinary)
        self._window_words = dictionaries.window_words
        # Windows overlap so that every passage of this many words fits within a single window.
        self._passage_words = (self._window_words + 1) // 2
        self._known: dict[bytes, tuple[int, int]] = {}

    def sizes(self, passage: bytes) -> tuple[int, int]:
        """Return a passage's compressed size in bytes under the toxic and ordinary dictionaries."""
        if passage not in self._known:
            self._known[passage] = self._toxic.size(passage), self._ordinary.size(
                passage
            )
        return self._known[passage]

    def passages(self, words: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """Yield (word offset, passage), in order, where the toxic dictionary compresses better.

        Each window is compressed with both dictionaries. Windows whose sizes differ are segmented
        into the spans that save the most bytes, so surrounding words do not dilute a toxic phrase.
        """
        width = self._window_words
        stride = self._window_words - self._passage_words + 1
        starts = range(0, max(len(words) - width + stride, 1), stride)
        windows = [
            _frame_passage(b" ".join(words[start : start + width])) for start in starts
        ]
        diff_indices = np.flatnonzero(
            self._toxic.lengths(windows) != self._ordinary.lengths(windows)
        )
        for run in (
            np.split(diff_indices, np.flatnonzero(np.diff(diff_indices) > 1) + 1)
            if len(diff_indices)
            else ()
        ):
            yield from self._divided(
                words, int(run[0]) * stride, int(run[-1]) * stride + width
            )

    def _divided(
        self, words: list[bytes], start: int, end: int
    ) -> list[tuple[int, bytes]]:
        """Select the passages that maximize bytes saved, with a one-byte penalty per extra word."""
        words = words[start:end]
        best = [(0, 0)]
        segments = []
        for stop in range(1, len(words) + 1):
            candidates = [(best[-1][0], 0)]
            for length in range(1, min(self._passage_words, stop) + 1):
                toxic_size, ordinary_size = self.sizes(
                    b" ".join(words[stop - length : stop])
                )
                candidates.append(
                    (
                        best[stop - length][0]
                        + ordinary_size
                        - toxic_size
                        - length
                        + 1,
                        -length,
                    )
                )
            best.append(max(candidates))
        stop = len(words)
        while stop > 0:
            if length := -best[stop][1]:
                segments.append(
                    (start + stop - length, b" ".join(words[stop - length : stop]))
                )
            stop -= length or 1
        return segments[::-1]


def train_dictionaries(
    toxic_texts: Iterable[bytes],
    ordinary_texts: Iterable[bytes],
    window_words: int,
    dictionary_bytes: int,
) -> CompressionDictionaries:
    """Train both dictionaries, using at most `dictionary_bytes` of passages from each class."""
    toxic_texts, ordinary_texts = (
        sorted({b" ".join(plain_words(text)) for text in texts})
        for texts in (toxic_texts, ordinary_texts)
    )
    substrings, passages = _select_discriminative_passages(toxic_texts, ordinary_texts)
    toxic_content = _build_dictionary_content(passages, dictionary_bytes)
    false_positives = Counter()
    dictionaries = CompressionDictionaries(toxic_content, b"", window_words)
    # Each iteration doubles the batch size and finds only false positives not already covered.
    for iteration in range(len(ordinary_texts).bit_length()):
        scorer = CompressionScorer(dictionaries)
        for text in ordinary_texts[(1 << iteration) - 1 : (2 << iteration) - 1]:
            for _, passage in scorer.passages(text.split()):
                if not any(substring in b" %b " % passage for substring in substrings):
                    false_positives[passage] += 1
        shared_content = _build_dictionary_content(false_positives, dictionary_bytes)
        dictionaries = CompressionDictionaries(
            toxic_content + shared_content, shared_content, window_words
        )
    return dictionaries


def _select_discriminative_passages(
    toxic_texts: list[bytes], ordinary_texts: list[bytes]
) -> tuple[list[bytes], list[bytes]]:
    """Return the substrings that distinguish toxic texts and the passages that cover them.

    Selection is greedy: the most discriminative substring is taken first, and its occurrences are
    extended to word boundaries. Later substrings must pass the test on uncovered occurrences alone.
    """
    texts = [b" %b \0" % text for text in (*toxic_texts, *ordinary_texts)]
    corpus = b"".join(texts) + bytes(_LONGEST_STRING)
    doc_offsets = offsets_from_lengths(list(map(len, texts)))
    positions = np.flatnonzero(np.frombuffer(corpus, np.uint8) == ord(" "))
    num_toxic_positions = np.searchsorted(positions, doc_offsets[len(toxic_texts)])
    ratio_test = _LikelihoodRatioTest(
        (num_toxic_positions + 1) / (len(positions) + 2), log(num_toxic_positions + 1)
    )

    substrings, passage_counts = [], Counter()
    covered = bytearray(len(corpus))
    substrings_per_doc = np.zeros(len(toxic_texts), np.int64)
    for _, length, ordinary_count, match_positions in sorted(
        _find_candidate_strings(
            corpus, doc_offsets, positions, len(toxic_texts), ratio_test
        )
    ):
        doc_ids = np.searchsorted(doc_offsets, match_positions, "right") - 1
        uncovered_spans = [
            (doc_id, pos, corpus.index(b" ", pos + length - 1))
            for doc_id, pos in zip(doc_ids.tolist(), match_positions)
            if substrings_per_doc[doc_id] < _STRINGS_PER_TEXT
            and not any(covered[pos : pos + length])
        ]
        matched_doc_ids = list({doc_id for doc_id, _, _ in uncovered_spans})
        if ratio_test.margin(len(matched_doc_ids), ordinary_count) >= 0:
            substrings.append(corpus[match_positions[0] : match_positions[0] + length])
            substrings_per_doc[matched_doc_ids] += 1
            for _, start, end in uncovered_spans:
                covered[start + 1 : end] = corpus[start + 1 : end]
                passage_counts[corpus[start + 1 : end]] += 1
    return substrings, [passage for passage, _ in passage_counts.most_common()]


@dataclass(frozen=True)
class _LikelihoodRatioTest:
    """Likelihood-ratio test, where `share` is the fraction of all words that are in toxic texts."""

    share: float
    needed: float

    def margin(
        self, toxic_count: np.ndarray | int, ordinary_count: np.ndarray | int
    ) -> np.ndarray:
        """Return a margin that is non-negative if the document counts skew significantly toxic."""
        log_ratio = sum(
            count
            * np.log(
                np.maximum(count, 1)
                / np.maximum(toxic_count + ordinary_count, 1)
                / prior
            )
            for count, prior in (
                (toxic_count, self.share),
                (ordinary_count, 1 - self.share),
            )
        )
        exceeds_min_odds = (
            toxic_count * (1 - self.share)
            > _MIN_ODDS_RATIO * ordinary_count * self.share
        )
        return np.where(exceeds_min_odds, log_ratio - self.needed, -1.0)


def _find_candidate_strings(
    corpus: bytes,
    doc_offsets: np.ndarray,
    positions: np.ndarray,
    num_toxic_docs: int,
    ratio_test: _LikelihoodRatioTest,
) -> Iterator[tuple[float, int, int, list[int]]]:
    """Yield (-margin, length, ordinary count, toxic positions) per minimal discriminative substring.

    Substrings starting at `positions` are extended byte by byte while they can still pass the test.
    """
    corpus_bytes = np.frombuffer(corpus, np.uint8)
    hashes = np.zeros(len(positions), np.uint64)
    doc_ids = np.searchsorted(doc_offsets, positions, "right") - 1
    for length in range(1, _LONGEST_STRING + 1):
        next_bytes = corpus_bytes[positions + length - 1]
        hashes = (hashes + next_bytes) * _HASH_MULTIPLIER
        active_indices = np.flatnonzero(next_bytes)
        if length >= _SHORTEST_MATCH:
            active_indices = active_indices[
                np.argsort(hashes[active_indices], kind="stable")
            ]
        positions = positions[active_indices]
        doc_ids = doc_ids[active_indices]
        hashes = hashes[active_indices]
        if length < _SHORTEST_MATCH or not len(positions):
            continue
        is_group_start = np.append(True, hashes[1:] != hashes[:-1])
        group_ids, group_offsets = np.cumsum(is_group_start) - 1, np.append(
            np.flatnonzero(is_group_start), len(positions)
        )
        is_first_in_doc, is_toxic = (
            is_group_start | (np.diff(doc_ids, prepend=-1) != 0),
            doc_ids < num_toxic_docs,
        )
        toxic_counts, ordinary_counts = (
            np.bincount(group_ids, is_first_in_doc & mask)
            for mask in (is_toxic, ~is_toxic)
        )
        margins = ratio_test.margin(toxic_counts, ordinary_counts)
        for group_id in np.flatnonzero(margins >= 0):
            group = slice(group_offsets[group_id], group_offsets[group_id + 1])
            yield -margins[group_id], length, int(ordinary_counts[group_id]), positions[
                group
            ][is_toxic[group]].tolist()
        should_extend = ((margins < 0) & (ratio_test.margin(toxic_counts, 0) >= 0))[
            group_ids
        ]
        positions = positions[should_extend]
        doc_ids = doc_ids[should_extend]
        hashes = hashes[should_extend]


def _build_dictionary_content(passages: Iterable[bytes], max_bytes: int) -> bytes:
    """Join the passages that fit in `max_bytes`, placing the first last, where matches cost least."""
    padded = [b" %b " % passage for passage in passages]
    num_passages = sum(size <= max_bytes for size in accumulate(map(len, padded)))
    return b"".join(reversed(padded[:num_passages]))


def _frame_passage(passage: bytes) -> bytes:
    return b"\0 %b %b" % (passage, _PADDING)


class _Compressor:
    def __init__(self, dictionary: bytes) -> None:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY,
            window_log=18,
            hash_log=16,
            chain_log=17,
            search_log=6,
            min_match=_SHORTEST_MATCH,
            write_content_size=False,
        )
        # Pad the dictionary because Zstandard does not find matches at its very start or end.
        padded = b"\1" + dictionary + b"\1" * 8
        zstd_dict = zstandard.ZstdCompressionDict(
            padded, zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        self._compress = compressor.compress
        self._overhead = len(self._compress(_frame_passage(b"")))

    def lengths(self, frames: list[bytes]) -> np.ndarray:
        return np.fromiter(map(len, map(self._compress, frames)), np.int64, len(frames))

    def size(self, passage: bytes) -> int:
        """Return a passage's compressed size in bytes, excluding frame overhead."""
        return len(self._compress(_frame_passage(passage))) - self._overhead
