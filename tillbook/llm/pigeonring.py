"""Find 64-bit fingerprints within a given Hamming distance using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments differs in at most
l * d / m. See Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search"
(2018). The principle is used twice: short chains determine which bits of a similar pair must match,
which defines the buckets, and full chains prune a bucket's candidate pairs before verification.
"""

from itertools import combinations

import numpy as np

BITS = 64


class RingSegments:
    """Splits the bits outside `fixed_mask` into a ring of segments."""

    def __init__(self, max_distance: int, fixed_mask: int = 0) -> None:
        free_bits = [bit for bit in range(BITS) if not fixed_mask >> bit & 1]
        self._fixed = fixed_mask
        # With two more segments than differing bits, a viable chain has two matching segments.
        size = max_distance + 2
        self._segments = [
            sum(1 << int(bit) for bit in part)
            for part in np.array_split(free_bits, size)
        ]
        self._budgets = [length * max_distance // size for length in range(1, size)]

    def bucket_masks(self) -> list[int]:
        """Return masks such that any similar pair matching on `fixed_mask` matches on at least one.

        A viable chain starts with a matching segment, and contains a second one by the time its
        length exceeds its distance threshold by two.
        """
        size = len(self._segments)
        lengths = (
            length
            for length, threshold in enumerate(self._budgets, 1)
            if length >= threshold + 2
        )
        chain_length = next(lengths, size)
        return sorted(
            {
                self._fixed | self._segments[first] | self._segments[second]
                for first, second in combinations(range(size), 2)
                if min(second - first, first + size - second) < chain_length
            }
        )

    def has_viable_chain(self, differences: np.ndarray) -> np.ndarray:
        """Check each pair's XOR for a start segment whose chains are all within their thresholds."""
        size = len(self._segments)
        viable = np.zeros(len(differences), bool)
        for start in range(size):
            candidates = np.flatnonzero(~viable)
            distances = np.zeros(len(candidates), np.uint8)
            for step, threshold in enumerate(self._budgets):
                segment = np.uint64(self._segments[(start + step) % size])
                distances += np.bitwise_count(differences[candidates] & segment)
                candidates = candidates[distances <= threshold]
                distances = distances[distances <= threshold]
            viable[candidates] = True
        return viable


def link_within_buckets(
    fingerprints: np.ndarray, buckets: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of similar pairs within each run of equal `buckets`, as indices."""
    ring = RingSegments(max_distance)
    roots = np.arange(len(fingerprints))
    left, offset = roots.copy(), 0
    padded = np.append(buckets, -1)
    while len(left := left[padded[left + (offset := offset + 1)] == buckets[left]]):
        differences = fingerprints[left] ^ fingerprints[left + offset]
        viable = np.flatnonzero(ring.has_viable_chain(differences))
        matches = left[viable[np.bitwise_count(differences[viable]) <= max_distance]]
        roots = union_components(roots, matches, matches + offset)
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return linked, roots[linked]


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to the union-find array `roots` and return each node's smallest connected node."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
