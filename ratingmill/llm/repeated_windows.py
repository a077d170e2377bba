"""Find repeated windows in excerpts by merging per-shard Burrows-Wheeler transforms (BWTs).

Excerpts are read as symbols of up to eight bytes, aligned at their anchors. Equal windows then
share all symbols between their two unaligned ends. Suffixes with a common prefix of that length
form an interval of the merged transform, within which only the two ends need to be compared.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingmill.llm import bwt
from ratingmill.llm.words import lengths_to_offsets
from ratingmill.llm.workers import list_array, struct_array

_SHARDS = 4

_SHARD_SCHEMA = """bucket long, symbols binary, strings array<struct<
            head long, size long, lead long, bytes long, id long, content long, offset long>>"""
_SPAN_SCHEMA = "id long, content long, start long, end long"


def symbol_width(window: int) -> int:
    """Return the bytes per symbol: the largest of 1, 2, 4 and 8 that divides the window size."""
    return math.gcd(window, 8)


def find_repeated_windows(
    excerpts: DataFrame, window: int, num_buckets: int
) -> DataFrame:
    """Return spans (id, content, start, end) that cover exactly the excerpts' repeated windows.

    `excerpts` has the columns id, content, offset, anchor, phases and body. Rows are hash-partitioned
    by anchor into `num_buckets` buckets, and each bucket is split into shards. Each shard is sorted
    independently, and each bucket is merged independently.
    """
    return (
        excerpts.selectExpr(
            f"pmod(xxhash64(anchor), {num_buckets}) AS bucket",
            f"pmod(xxhash64(id, offset), {_SHARDS}) AS shard",
            *("id", "content", "offset", "phases", "body"),
        )
        .groupBy("bucket", "shard")
        .applyInArrow(
            lambda shard: _transform_shard(shard, symbol_width(window)), _SHARD_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(lambda shards: _merge_shards(shards, window), _SPAN_SCHEMA)
    )


def _transform_shard(excerpts: pa.Table, width: int) -> pa.Table:
    """Compute the BWT of one string per excerpt and phase, padded to align anchors with symbols."""
    rows, phases = np.nonzero(
        (excerpts["phases"].to_numpy()[:, None] >> np.arange(width)) & 1
    )
    exploded = excerpts.take(rows)
    left_pads = -phases % width
    bodies = exploded["body"].to_pylist()
    lengths = np.array([len(body) for body in bodies])
    sizes = (left_pads + lengths + width - 1) // width + 1
    padded = b"".join(
        (bytes(left_pad) + body).ljust(size * width, b"\0")
        for left_pad, body, size in zip(left_pads.tolist(), bodies, sizes.tolist())
    )
    symbols, heads, _ = bwt.transform(np.frombuffer(padded, f"<u{width}"), sizes)
    locations = {
        name: exploded[name].to_numpy() for name in ("id", "content", "offset")
    }
    strings = struct_array(
        head=heads, size=sizes, lead=left_pads, bytes=lengths, **locations
    )
    return pa.table(
        {
            "bucket": excerpts["bucket"][:1],
            "symbols": [symbols.tobytes()],
            "strings": list_array([0, len(strings)], strings),
        }
    )


def _merge_shards(shards: pa.Table, window: int) -> pa.Table:
    width = symbol_width(window)
    transforms = [
        bwt.Transform(
            np.frombuffer(symbols.as_buffer(), f"<u{width}"),
            *(strings.values.field(name).to_numpy() for name in ("head", "size")),
        )
        for symbols, strings in zip(shards["symbols"], shards["strings"])
    ]
    merged = bwt.merge(transforms, depth=window // width - 1)
    strings = shards["strings"].combine_chunks().flatten()
    sizes, left_pads, lengths, offsets = (
        strings.field(name).to_numpy() for name in ("size", "lead", "bytes", "offset")
    )

    body_starts = lengths_to_offsets(sizes)[:-1] * width + left_pads
    deltas = np.zeros(len(merged.text) * width, np.int8)
    deltas[body_starts], deltas[body_starts + lengths - window + 1] = 1, -1
    is_repeated = _mark_repeated_starts(
        merged, np.cumsum(deltas, dtype=np.int8) > 0, window
    )

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    string_indices = np.searchsorted(body_starts, starts, side="right") - 1
    shifts = (offsets - body_starts)[string_indices]
    return pa.table(
        {
            "id": strings.field("id").take(string_indices),
            "content": strings.field("content").take(string_indices),
            "start": starts + shifts,
            "end": stops - 1 + window + shifts,
        }
    )


def _mark_repeated_starts(
    merged: bwt.MergedTransform, is_window_start: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the byte positions in the merged text where a repeated window starts."""
    width = merged.text.itemsize
    depth = window // width - 1
    matches_previous = merged.common == depth
    in_interval = matches_previous | np.roll(matches_previous, -1)
    interval_ids = np.cumsum(~matches_previous)[in_interval]
    suffixes = merged.suffixes[in_interval]
    prev_symbols = merged.text[suffixes - 1]
    next_symbols = merged.text[suffixes + depth]

    is_repeated = np.zeros_like(is_window_start)
    for shift in range(width):
        # A window includes the previous symbol's last `shift` bytes and the next one's first `width - shift`.
        prefix_mask = merged.text.dtype.type(256 ** (width - shift) - 1)
        starts = suffixes * width - shift
        is_valid = is_window_start[starts]
        edge_bytes = ((prev_symbols & ~prefix_mask) | (next_symbols & prefix_mask))[
            is_valid
        ]
        window_keys = (
            interval_ids[is_valid] << 32 | np.unique(edge_bytes, return_inverse=True)[1]
        )
        _, group_ids, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        is_repeated[starts[is_valid][counts[group_ids] > 1]] = True
    return is_repeated
