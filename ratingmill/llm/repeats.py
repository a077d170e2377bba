"""Exact substring deduplication: remove every repeated passage in a corpus, at byte granularity.

A byte is repeated if it lies in a window of `window` bytes that also occurs elsewhere, in any
document. Equal windows have equal anchors (see `anchors`), so only excerpts whose anchor occurs
more than once are candidates, and the rest are never suffix-sorted. Identical excerpts are marked
as fully repeated and deduplicated. Windows shared by distinct excerpts are found by merging their
Burrows-Wheeler transforms (see `repeated_windows`).

To handle skew, excerpts of an anchor that is too frequent for one task are split again using longer
anchors. The longest anchor is the window itself, so task size stays bounded no matter how often a
passage occurs.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.llm.anchors import EXCERPTS_SCHEMA, extract_excerpts
from ratingmill.llm.repeated_windows import find_repeated_windows, symbol_width
from ratingmill.llm.rows import (
    pack_and_join,
    row_key,
    materialize,
    text_bytes,
    unpack_rows,
)
from ratingmill.llm.workers import apply_text_udf
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.sieves import split_by_bloom_filter
from ratingmill.sources.scratch import Sized, Stored

WINDOW_BYTES = 400

_LOCATION_COLUMNS = ["id", "content", "offset"]
_CONTENT_KEY_COLUMNS = ["anchor", "digest"]
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_ARROW_TYPE = pa.struct(
    {"kept": pa.binary(), "removed": pa.list_(_SPAN_ARROW_TYPE)}
)
_REMOVAL_SCHEMA = "struct<kept: binary, removed: array<struct<start: long, end: long>>>"


@dataclass(frozen=True)
class ChunkSizes:
    """Sizes in bytes of a text chunk and of a bucket of excerpts that is merged in one task.

    These settings never affect the result.
    """

    piece_bytes: int = 2**17
    bucket_bytes: int = 2**20


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, chunk_sizes: ChunkSizes = ChunkSizes()
) -> DataFrame:
    """Add `removed`, the maximal spans (start, end) of repeated bytes, and `kept`, all other bytes.

    Offsets are zero-based UTF-8 byte positions, so `kept` may contain partial characters. Every
    occurrence of a passage is removed, including overlapping ones, and passages never cross
    documents. Null text is treated as empty. Each row is a separate document regardless of its id,
    so a duplicate row loses all its text unless that is shorter than a window. The new columns
    replace existing columns of the same name.
    """
    if window < 16:
        raise ValueError(f"A window must have at least 16 bytes: {window}")
    span_tables = _find_repeated_spans(
        _pieces(docs, window, chunk_sizes.piece_bytes), window, chunk_sizes
    )
    spans = materialize(
        reduce(DataFrame.unionByName, (table.frame for table in span_tables))
        .groupBy(F.struct("id", "content").alias("key"))
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    for table in span_tables:
        table.release()

    text = text_bytes("row.text")
    affected_text = F.when(F.col("spans").isNotNull(), text).otherwise(F.lit(b""))
    removal_result = apply_text_udf(
        _remove_spans, _REMOVAL_SCHEMA, affected_text, F.col("spans")
    )
    return unpack_rows(
        pack_and_join(docs, row_key(), spans).withColumn("cut", removal_result),
        kept=F.coalesce("cut.kept", text),
        removed=F.coalesce("cut.removed", F.array()),
    )


def _pieces(docs: DataFrame, window: int, chunk_bytes: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window falls in exactly one chunk."""
    return (
        docs.select(row_key().alias("key"), text_bytes().alias("text"))
        .filter(F.length("text") >= window)
        .selectExpr(
            "*",
            f"explode(sequence(0L, length(text) - {window}, {chunk_bytes})) AS offset",
        )
        .selectExpr(
            "key.*",
            "offset",
            f"substring(text, int(offset) + 1, {chunk_bytes + window - 1}) AS body",
        )
    )


def _find_repeated_spans(
    chunks: DataFrame, window: int, chunk_sizes: ChunkSizes
) -> list[Stored]:
    """Return tables of spans (id, content, start, end) that together cover all repeated windows."""
    span_tables, intermediates = [], []
    min_anchor_bytes = max(window // 4, symbol_width(window))
    for anchor_bytes in sorted(
        {min_anchor_bytes, window - window // 8, window - 4, window}
    ):
        spans, skewed_excerpts = _search_by_anchors(
            chunks, window, anchor_bytes, chunk_sizes
        )
        span_tables.append(spans)
        if skewed_excerpts is None:
            break
        intermediates.append(skewed_excerpts)
        chunks = skewed_excerpts.frame
    for table in intermediates:
        table.release()
    return span_tables


def _search_by_anchors(
    chunks: DataFrame, window: int, anchor_bytes: int, chunk_sizes: ChunkSizes
) -> tuple[Stored, Stored | None]:
    """Return the repeated spans found at one anchor length, and any excerpts of skewed anchors."""
    excerpts = _excerpts_of_shared_anchors(chunks, window, anchor_bytes)
    representative = F.min(
        F.struct(*_LOCATION_COLUMNS, "start", "size", "phases", "sites")
    ).alias("one")
    deduped = materialize(
        excerpts.frame.groupBy(*_CONTENT_KEY_COLUMNS)
        .agg(representative, (F.count("*") > 1).alias("copied"))
        .select(*_CONTENT_KEY_COLUMNS, "copied", "one.*"),
        {"copied": F.count_if("copied")},
    )
    is_skewed = (F.col("load") > chunk_sizes.bucket_bytes) & (anchor_bytes < window)
    shared_anchors = materialize(
        deduped.frame.groupBy("anchor")
        .agg(
            F.expr("sum(sites) AS sites"),
            F.expr("sum(size * bit_count(phases)) AS load"),
        )
        .filter("sites > 1")
        .select("anchor", "load", is_skewed.alias("crowded")),
        {
            "load": F.sum(F.when(~F.col("crowded"), F.col("load"))),
            "crowded": F.count_if("crowded"),
        },
    )
    candidates = materialize(
        join_lookup(deduped.frame, shared_anchors, ["anchor"], spread_by="id")
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            F.collect_list(
                F.struct("anchor", "start", "size", "phases", "crowded")
            ).alias("cuts")
        )
    )

    duplicates = deduped.bounding(
        deduped.frame.filter("copied"), deduped.metrics["copied"]
    )
    duplicate_spans = join_lookup(
        excerpts.frame, duplicates, _CONTENT_KEY_COLUMNS, "left_semi", spread_by="id"
    ).selectExpr(
        "id", "content", "offset + start AS start", "offset + start + size AS end"
    )
    num_buckets = math.ceil(
        (shared_anchors.metrics["load"] or 1) / chunk_sizes.bucket_bytes
    )
    window_spans = find_repeated_windows(
        _fetch_excerpt_bodies(chunks, candidates, crowded=False), window, num_buckets
    )
    spans = materialize(duplicate_spans.union(window_spans))
    skewed_excerpts = None
    if shared_anchors.metrics["crowded"]:
        skewed_excerpts = materialize(
            _fetch_excerpt_bodies(chunks, candidates, crowded=True).select(
                *_LOCATION_COLUMNS, "body"
            )
        )
    for table in (excerpts, deduped, shared_anchors, candidates):
        table.release()
    return spans, skewed_excerpts


def _excerpts_of_shared_anchors(
    chunks: DataFrame, window: int, anchor_bytes: int
) -> Stored:
    """Return the locations, without the bytes, of excerpts whose anchor occurs more than once."""
    excerpts = apply_text_udf(
        lambda texts: extract_excerpts(
            texts, window, anchor_bytes, symbol_width(window)
        ),
        EXCERPTS_SCHEMA,
        F.col("body"),
        slice_bytes=2**16,
    )
    chunk_excerpts = materialize(
        chunks.select(*_LOCATION_COLUMNS, excerpts.alias("excerpts"))
    )
    exploded_df = chunk_excerpts.frame.select(*_LOCATION_COLUMNS, F.inline("excerpts"))
    anchor_counts = exploded_df.groupBy("anchor").agg(F.sum("sites").alias("sites"))
    shared_anchors = materialize(anchor_counts.filter("sites > 1").select("anchor"))
    matched_excerpts = materialize(
        join_lookup(
            exploded_df, shared_anchors, ["anchor"], "left_semi", spread_by="id"
        )
    )
    chunk_excerpts.release()
    shared_anchors.release()
    return matched_excerpts


def _fetch_excerpt_bodies(
    chunks: DataFrame, candidates: Stored, crowded: bool
) -> DataFrame:
    """Fetch the bytes of either the skewed (`crowded`) or the non-skewed candidate excerpts.

    A Bloom filter avoids shuffling chunks that contain none.
    """
    matching_excerpts = F.filter("cuts", lambda excerpt: excerpt.crowded == crowded)
    excerpts = candidates.frame.withColumn("cuts", matching_excerpts).filter(
        F.size("cuts") > 0
    )
    candidate_chunks, _ = split_by_bloom_filter(
        chunks,
        Sized(
            excerpts.select(*_LOCATION_COLUMNS),
            candidates.rows,
            8 * (len(_LOCATION_COLUMNS) + 1),
        ),
    )
    return (
        candidate_chunks.dropDuplicates(_LOCATION_COLUMNS)
        .join(excerpts, _LOCATION_COLUMNS)
        .select(*_LOCATION_COLUMNS, "body", F.inline("cuts"))
        .withColumn("body", F.expr("substring(body, start + 1, size)"))
        .withColumn("offset", F.col("offset") + F.col("start"))
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Return each text with its spans removed, plus the merged spans; null if it has no spans."""
    results = [None] * len(texts)
    for row in np.flatnonzero(pc.is_valid(spans)):
        starts, ends = (
            np.sort(column.to_numpy()) for column in spans[row].values.flatten()
        )
        gaps = starts[1:] > ends[:-1]
        starts = [int(starts[0]), *starts[1:][gaps].tolist()]
        ends = [*ends[:-1][gaps].tolist(), int(ends[-1])]
        text = texts[row].as_py()
        remaining = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, None])
        )
        results[row] = (remaining, list(zip(starts, ends)))
    return pa.array(results, _REMOVAL_ARROW_TYPE)
