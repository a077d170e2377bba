"""Content-defined chunking that assigns identical byte windows to the same key.

A window's anchor is its `gram`-byte n-gram with the minimum hash, taking the leftmost on ties
(Schleimer et al., "Winnowing", 2003). It depends only on the window's contents, so identical
windows have the same anchor at the same offset. Adjacent windows usually share an anchor and are
merged into an excerpt.
"""

import hashlib

import numpy as np
import pyarrow as pa

from ratingmill.llm.words import GOLDEN_RATIO_64, flatten_bytes, sliding_int_view
from ratingmill.llm.workers import list_array, struct_array

EXCERPTS_SCHEMA = "array<struct<anchor long, digest binary, start int, size int, phases int, sites int>>"

# Cap the excerpt length, since all windows of a periodic text can share the same anchor.
_WINDOWS_PER_EXCERPT = 1024

_DIGEST_BYTES = 12


def extract_excerpts(
    texts: pa.Array, window: int, gram: int, width: int
) -> pa.ListArray:
    """Split each text into excerpts that together contain each window exactly once.

    Every text must be at least `window` bytes long. Each excerpt has an `anchor` hash, a content
    `digest`, a `start` offset and `size` in bytes, the number of distinct anchor positions
    (`sites`), and a bitmask of those positions within the excerpt modulo `width` (`phases`).
    """
    data, offsets = flatten_bytes(texts)
    hashes = _gram_hashes(data, gram, width)
    packed_hash_pos = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    anchor_positions = _sliding_minimum(packed_hash_pos, window - gram + 1).astype(
        np.uint32
    )

    # Find runs of windows with the same anchor position, excluding any that cross a text boundary.
    window_limits = offsets[1:] - window + 1
    change_points = np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1
    run_bounds = np.unique(np.concatenate([change_points, offsets[:-1], window_limits]))
    text_indices = np.searchsorted(offsets, run_bounds[:-1], side="right") - 1
    in_bounds = run_bounds[:-1] < window_limits[text_indices]
    run_starts = run_bounds[:-1][in_bounds]
    run_ends = run_bounds[1:][in_bounds]
    text_indices = text_indices[in_bounds]
    anchors = hashes[anchor_positions[run_starts]]

    is_excerpt_start = np.concatenate(
        [
            [True],
            (anchors[1:] != anchors[:-1]) | (text_indices[1:] != text_indices[:-1]),
        ]
    )
    window_offsets = (
        run_starts - run_starts[is_excerpt_start][np.cumsum(is_excerpt_start) - 1]
    )
    is_excerpt_start[1:] |= np.diff(window_offsets // _WINDOWS_PER_EXCERPT) > 0
    first_run_indices = np.flatnonzero(is_excerpt_start)
    starts = run_starts[first_run_indices]
    ends = np.maximum.reduceat(run_ends, first_run_indices) + window - 1
    phase_bits = (
        1
        << (anchor_positions[run_starts] - starts[np.cumsum(is_excerpt_start) - 1])
        % width
    )
    fields = {
        "start": starts - offsets[text_indices[first_run_indices]],
        "size": ends - starts,
        "phases": np.bitwise_or.reduceat(phase_bits, first_run_indices),
        "sites": np.diff(first_run_indices, append=len(is_excerpt_start)),
    }
    chunks = map(
        memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    excerpts = struct_array(
        anchor=anchors[first_run_indices].view(np.int64),
        digest=pa.array(
            [hashlib.sha256(chunk).digest()[:_DIGEST_BYTES] for chunk in chunks]
        ),
        **{name: values.astype(np.int32) for name, values in fields.items()},
    )
    return list_array(
        np.searchsorted(text_indices[first_run_indices], np.arange(len(offsets))),
        excerpts,
    )


def _gram_hashes(data: np.ndarray, gram: int, width: int) -> np.ndarray:
    """Hash the `gram` bytes at each offset by repeatedly combining two shorter n-gram hashes."""
    hashes = sliding_int_view(data, width) * GOLDEN_RATIO_64
    span = width
    while span < gram:
        step = min(span, gram - span)
        left, right = hashes[:-step], hashes[step:]
        hashes = left >> 29
        hashes ^= left
        hashes += right
        hashes *= GOLDEN_RATIO_64
        span += step
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
