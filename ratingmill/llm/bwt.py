"""Multi-string Burrows-Wheeler transforms (BWTs), merged by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). The
longest common prefix (LCP) array is a by-product, as in Egidi and Manzini, "Lightweight BWT and LCP
merging via the Gap algorithm" (2017). Symbols are unsigned integers. Every string has a unique end
marker, which sorts before all symbols and before the end markers of later strings.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ratingmill.llm.words import lengths_to_offsets

_LOW_32_BITS_MASK = 2**32 - 1


class Transform(NamedTuple):
    """A BWT: the symbol preceding each sorted suffix, plus the row and size of each full string.

    `sizes` includes the end markers. At the rows in `heads`, the symbol represents an end marker.
    """

    symbols: np.ndarray
    heads: np.ndarray
    sizes: np.ndarray


class MergedTransform(NamedTuple):
    """The concatenated strings of several BWTs and their merged suffix array.

    `common` is the LCP array: the length of the prefix each suffix shares with the previous one.
    """

    text: np.ndarray
    suffixes: np.ndarray
    common: np.ndarray


def transform(text: np.ndarray, sizes: np.ndarray) -> Transform:
    """Build a shard's BWT by prefix doubling. Each string's last symbol is its end marker."""
    offsets = lengths_to_offsets(sizes)
    keys = _rank_symbols(text, markers=offsets[1:] - 1)
    step = 1
    while True:
        ranks = keys
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        order = np.argsort(keys)
        keys[order] = np.cumsum(_mark_run_starts(keys[order])) - 1
        if keys[order[-1]] == len(text) - 1:
            return Transform(text[order - 1], keys[offsets[:-1]], sizes)
        step *= 2


def merge(shards: Sequence[Transform], depth: int) -> MergedTransform:
    """Sort the suffixes of all shards by their first `depth` symbols, without comparing suffixes.

    The interleave records the source shard of each row in the merged BWT. Each pass reads the
    shards' symbols in interleave order and stably sorts the rows by symbol, which extends the
    sorted prefix of every suffix by one symbol. Two rows stay in the same group while their source
    rows share a group and a symbol. The number of passes for which this holds is their LCP.
    """
    offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    marker_rows = np.concatenate(
        [shard.heads + offset for shard, offset in zip(shards, offsets)]
    )
    ranks = _rank_symbols(symbols, markers=marker_rows)
    shard_ids = np.repeat(np.arange(len(shards), dtype=np.uint8), np.diff(offsets))

    positions = np.arange(len(symbols))
    shifted_ranks = ranks << 32
    interleave = shard_ids
    sort_keys = np.empty_like(ranks)
    group_ids = np.zeros(len(symbols), np.int32)
    lcp = np.zeros(len(symbols), np.int32)
    for _ in range(depth):
        sort_keys[np.argsort(interleave, kind="stable")] = shifted_ranks
        sort_keys |= positions
        sort_keys.sort()
        source_rows = sort_keys & _LOW_32_BITS_MASK
        interleave = interleave[source_rows]
        is_group_start = _mark_run_starts(
            sort_keys - source_rows + group_ids[source_rows]
        )
        if is_group_start.all():
            break
        group_ids = np.cumsum(is_group_start, dtype=np.int32)
        lcp += ~is_group_start

    starts = _suffix_starts(shards, ranks, offsets)
    text = np.empty_like(symbols)
    suffixes = np.empty_like(starts)
    text[starts - 1] = symbols
    suffixes[np.argsort(interleave, kind="stable")] = starts
    return MergedTransform(text, suffixes, lcp)


def _rank_symbols(symbols: np.ndarray, markers: np.ndarray) -> np.ndarray:
    """Map symbols to order-preserving ranks, reserving the lowest ranks for the end markers."""
    ranks = np.unique(symbols, return_inverse=True)[1] + len(markers)
    ranks[markers] = np.arange(len(markers))
    return ranks


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _suffix_starts(
    shards: Sequence[Transform], ranks: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Recover each shard's suffix positions by following the LF mapping from the end markers."""
    lf_mapping = np.empty_like(ranks)
    for start, end in zip(offsets, offsets[1:]):
        rows = np.arange(start, end)
        lf_mapping[np.sort(ranks[rows] << 32 | rows) & _LOW_32_BITS_MASK] = rows
    rows = np.concatenate(
        [np.arange(len(s.sizes)) + start for s, start in zip(shards, offsets)]
    )
    num_strings = len(rows)
    positions = np.cumsum(np.concatenate([shard.sizes for shard in shards])) - 1
    starts = np.empty_like(ranks)
    while len(rows):
        starts[rows] = positions
        is_active = ranks[rows] >= num_strings
        rows = lf_mapping[rows[is_active]]
        positions = positions[is_active] - 1
    return starts
