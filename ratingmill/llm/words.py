"""Vectorized hashing of words and shingles into flat arrays of 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """A variable-length sequence per text, with text i at values[bounds[i]:bounds[i + 1]]."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values per text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(texts: pa.Array) -> RaggedArray:
    """Convert an Arrow array of texts to a ragged array of bytes."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def sliding_int_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view of the `width`-byte little-endian integers starting at each byte offset."""
    return np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span data[start:end] in eight-byte chunks."""
    chunk_counts = np.maximum((ends - starts + 7) >> 3, 1)
    offsets = lengths_to_offsets(chunk_counts)
    positions = np.repeat(starts - 8 * offsets[:-1], chunk_counts) + 8 * np.arange(
        offsets[-1]
    )
    remaining = np.repeat(ends, chunk_counts) - positions
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = (
        sliding_int_view(padded, 8)[positions] & _BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(chunks + (remaining + 1).astype(np.uint64) * GOLDEN_RATIO_64),
        offsets[:-1],
    )


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Split each text on ASCII whitespace and hash its words, lowercasing ASCII letters."""
    data, bounds = texts
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    lowercased = data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))
    return RaggedArray(
        hash_spans(lowercased, starts, ends), np.searchsorted(starts, bounds)
    )


def hash_shingles(words: RaggedArray, length: int) -> RaggedArray:
    """Hash each text's `length`-word shingles. Shorter texts yield one, or none if empty."""
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - length + 1, 1), 0)
    bounds = lengths_to_offsets(counts)
    starts = np.repeat(words.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    word_counts = np.repeat(words.lengths, counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        shingles *= GOLDEN_RATIO_64
        shingles += words.values.take(starts + offset, mode="clip") * (
            offset < word_counts
        )
    return RaggedArray(mix64(shingles), bounds)
