"""A hierarchical index over Gray-ordered 64-bit codes for Hamming-distance similarity search.

Adjacent codes in Gray order differ in few bits, so a run of codes shares a long bit pattern. The
index follows Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries
over MapReduce" (2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The search keeps about this many node pairs in memory per level, regardless of the result size.
_FRONTIER = 2**16


class _TreeLevel(NamedTuple):
    """For each node, a mask of the bits shared by all codes in its subtree, and their values."""

    masks: np.ndarray
    patterns: np.ndarray


class _Pairs(NamedTuple):
    """Candidate node pairs, with the bits compared so far and the Hamming distance over them."""

    left: np.ndarray
    right: np.ndarray
    compared: np.ndarray
    differences: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "_Pairs":
        return _Pairs(*(column[indexer] for column in self))


class GrayIndex:
    """A binary tree over codes sorted by Gray rank."""

    def __init__(self, codes: np.ndarray):
        self._levels = [_TreeLevel(~np.zeros_like(codes), codes)]
        while len(self._levels[-1].masks) > 1:
            masks, patterns = self._levels[-1]
            left = np.arange(0, len(masks), 2)
            right = np.minimum(left + 1, len(masks) - 1)
            shared_bits = (
                masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            )
            self._levels.append(_TreeLevel(shared_bits, patterns[left] & shared_bits))

    def close_pairs(
        self, max_distance: int, equal_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row pairs i < j with a Hamming distance of at most `max_distance`.

        The codes must also match on every bit in the `equal_bits` mask. Two nodes are compared only
        on bits not already compared for their ancestors, and their subtrees are pruned once the
        accumulated distance exceeds `max_distance`.
        """
        root = _Pairs(
            *(np.zeros(1, dtype) for dtype in (np.int64, np.int64, np.uint64, np.uint8))
        )
        stack = [(len(self._levels) - 1, root)]
        while stack:
            height, pairs = stack.pop()
            if height == 0:
                matches = pairs.select(pairs.left < pairs.right)
                yield matches.left, matches.right
                continue
            children = _expand_candidate_pairs(
                pairs, self._levels[height - 1], max_distance, np.uint64(equal_bits)
            )
            for start in range(0, len(children.left), _FRONTIER):
                stack.append(
                    (height - 1, children.select(slice(start, start + _FRONTIER)))
                )


def _expand_candidate_pairs(
    parents: _Pairs, level: _TreeLevel, max_distance: int, equal_bits: np.uint64
) -> _Pairs:
    """Expand parent pairs into child pairs, pruning those that cannot contain a match."""
    pairs = _Pairs(
        (2 * parents.left[:, None] + [0, 0, 1, 1]).ravel(),
        (2 * parents.right[:, None] + [0, 1, 0, 1]).ravel(),
        parents.compared.repeat(4),
        parents.differences.repeat(4),
    )
    left, right, compared_bits, distances = pairs.select(
        (pairs.left <= pairs.right) & (pairs.right < len(level.masks))
    )
    fixed_bits = level.masks[left] & level.masks[right]
    differing_bits = (
        (level.patterns[left] ^ level.patterns[right]) & fixed_bits & ~compared_bits
    )
    distances = distances + np.bitwise_count(differing_bits)
    is_candidate = (distances <= max_distance) & (differing_bits & equal_bits == 0)
    return _Pairs(left, right, fixed_bits, distances).select(is_candidate)
