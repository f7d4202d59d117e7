"""Extend matching word blocks in both directions, vectorised over all hits in a task.

Hits on identical blocks start in one equivalence class. Each additional word partitions a class
by that word, so a class is a repeat extended up to that point, represented by its earliest hit.
Hits are never compared pairwise, so the cost is linear no matter how often a passage occurs.
"""

from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.texts import offsets_from_lengths, word_hashes


class WordSequence:
    """The concatenated, dictionary-encoded words of a batch of texts. Positions are zero-based."""

    def __init__(self, texts: pa.Array) -> None:
        # The view skips UTF-8 validation, which splitting on ASCII whitespace does not need.
        token_lists = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        tokens = token_lists.flatten().view(pa.large_binary())
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.owners = (
            token_lists.value_parent_indices()
            .filter(is_word)
            .to_numpy()
            .astype(np.int32)
        )
        self.starts = offsets_from_lengths(
            np.bincount(self.owners, minlength=len(texts))
        )

    def hashes(self) -> np.ndarray:
        """Return each word's hash. Unlike the ids in `numbers`, hashes are stable across tasks."""
        return word_hashes(self._vocabulary.to_pylist())[self.numbers]

    def places_with_room(self, num_words: int) -> np.ndarray:
        """Return the start positions of all `num_words`-word windows that fit within one text."""
        end_text_ids = self.owners[num_words - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def quotes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each run of words as bytes, joined by single spaces."""
        words = self._vocabulary.take(self.numbers[expand_runs(starts, lengths)])
        runs = pa.LargeListArray.from_arrays(offsets_from_lengths(lengths), words)
        return pc.binary_join(runs, pa.scalar(b" ", words.type)).to_numpy(
            zero_copy_only=False
        )


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, with start positions in `starts` and counts in `windows`.

    Every window in a run contains the block at that run's position in `pivots`.
    """

    starts: np.ndarray
    windows: np.ndarray
    pivots: np.ndarray

    def repeats(
        self, words: WordSequence, block_words: int, window_words: int
    ) -> np.ndarray:
        """Return the positions of windows duplicated in an earlier run at the same block offset."""

        def extend_classes(
            classes: np.ndarray, offsets: Iterable[int]
        ) -> list[np.ndarray]:
            # Reading beyond a run is safe, since none of its windows include those words.
            word_ids = (
                words.numbers.take(self.pivots + offset, mode="clip")
                for offset in offsets
            )
            return list(accumulate(word_ids, _refine_classes, initial=classes))

        max_extension = window_words - block_words
        block_classes = extend_classes(
            np.zeros(len(self.pivots), np.int32), range(block_words)
        )[-1]
        left_classes = extend_classes(block_classes, range(-1, -max_extension - 1, -1))
        right_classes = extend_classes(block_classes, range(block_words, window_words))
        duplicates = []
        for shift in range(max_extension + 1):
            positions = self.pivots - shift
            run_indices = np.flatnonzero(
                (self.starts <= positions) & (positions < self.starts + self.windows)
            )
            classes = _refine_classes(
                left_classes[shift][run_indices],
                right_classes[max_extension - shift][run_indices],
            )
            duplicates.append(
                np.delete(
                    positions[run_indices], np.unique(classes, return_index=True)[1]
                )
            )
        return np.sort(np.concatenate(duplicates))


def find_consecutive_runs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each consecutive run in sorted, non-negative `numbers`."""
    start_indices = np.flatnonzero(np.diff(numbers, prepend=-2) != 1)
    return numbers[start_indices], np.diff(start_indices, append=len(numbers))


def expand_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand runs with the given starts and lengths into a flat array of integers."""
    offsets = offsets_from_lengths(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _refine_classes(classes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Assign a new class id to each distinct (class, number) pair."""
    pairs = classes.astype(np.int64) << 32 | numbers
    return pa.array(pairs).dictionary_encode().indices.to_numpy()
