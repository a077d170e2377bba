"""Near-duplicate detection using SimHash and exact search over a Gray-order hierarchical index.

Fingerprints within Hamming distance d match on at least one of d + 1 bit blocks. For each block,
the distinct fingerprints are rotated to make it the prefix, sorted by Gray rank and split into
equal-sized segments, each indexed by one task. When a prefix spans several segments, their common
bit patterns form the top level of the index and prune the segment pairs to compare. Task size is
therefore bounded regardless of corpus size or the number of duplicates.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.llm import groups
from ratingmill.llm.gray_index import GrayIndex
from ratingmill.llm.rows import materialize, text_bytes
from ratingmill.llm.workers import apply_text_udf, distribute_package
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.numbering import add_row_numbers

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENT_ROWS = 32_768

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the strict bitwise majority of its XXH64 shingle hashes.

    ASCII letters are lowercased, and repeated shingles count each time. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return apply_text_udf(compute, "long", text_bytes(text_col))


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id (its connected component's lowest id).

    Fingerprints are connected if they differ in at most `max_distance` bits, so empty and null
    texts share a component. Rows with the same id form one document, which can match on any of its
    texts. Rows with a null id have no edges and no component.
    """
    fingerprints = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    ).frame
    distinct, duplicate_edges = groups.deduplicate_by_key(fingerprints, "fingerprint")
    edges = link_similar_fingerprints(distinct.frame, max_distance, segment_rows)
    return groups.with_component_id(
        fingerprints, duplicate_edges.unionByName(edges), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component, the one with the lowest id, plus all rows with a null id."""
    components = near_duplicate_components(docs, shingle_words, max_distance)
    return groups.keep_group_representatives(docs, components, "component_id")


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Given distinct fingerprints, return doc_id edges (a, b) that connect all near-duplicates."""
    if not 0 <= max_distance < 64:
        raise ValueError(f"The distance must be from 0 to 63 bits: {max_distance}")
    distribute_package(fingerprints.sparkSession)
    prefix_bits = 64 // (max_distance + 1)
    ranked = _rotate_fingerprints(fingerprints, max_distance + 1, prefix_bits)
    segmented = add_row_numbers(ranked, ["turn", "rank"], "position").frame.selectExpr(
        "doc_id",
        "code",
        "position",
        "turn",
        f"shiftrightunsigned(code, {64 - prefix_bits}) AS lead",
        f"(position - 1) DIV {segment_rows} AS segment",
    )
    segment_pairs = materialize(
        _segments_to_compare(segmented, max_distance, segment_rows)
    )
    cross_segment_rows = join_lookup(
        segmented, segment_pairs, ["turn", "lead", "segment"]
    )
    tiles = segmented.withColumns({"low": F.col("segment"), "high": F.col("segment")})
    return (
        tiles.unionByName(cross_segment_rows)
        .select("turn", "low", "high", "position", "code", "doc_id")
        .groupBy("turn", "low", "high")
        .applyInArrow(
            lambda tile: _search_tile(tile, max_distance, prefix_bits),
            groups.EDGE_SCHEMA,
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def _rotate_fingerprints(
    fingerprints: DataFrame, num_blocks: int, prefix_bits: int
) -> DataFrame:
    """Rotate each block of each fingerprint into the prefix and compute the result's Gray rank."""
    rotations = F.explode(
        F.sequence(F.lit(0), F.lit((num_blocks - 1) * prefix_bits), F.lit(prefix_bits))
    )
    code = F.expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    ranked = fingerprints.withColumn("turn", rotations).select(
        "doc_id", "turn", code.alias("code"), code.alias("rank")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked


def _segments_to_compare(
    segmented: DataFrame, max_distance: int, segment_rows: int
) -> DataFrame:
    """Map each prefix and segment to the tiles (low, high) its rows must be replicated to."""
    nodes = (
        segmented.groupBy("turn", "lead", "segment")
        .agg(
            F.bit_and("code").alias("pattern"),
            F.expr("~(bit_and(code) ^ bit_or(code)) AS mask"),
            F.bool_or(F.col("position") % segment_rows <= 1).alias("at_edge"),
        )
        .filter("at_edge")
    )
    return (
        nodes.alias("a")
        .join(nodes.alias("b"), ["turn", "lead"])
        .filter("a.segment < b.segment")
        .filter(
            f"bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {max_distance}"
        )
        .selectExpr("turn", "lead", "a.segment AS low", "b.segment AS high")
        .withColumn("segment", F.explode(F.array("low", "high")))
    )


def _search_tile(tile: pa.Table, max_distance: int, prefix_bits: int) -> pa.Table:
    ordered = tile.sort_by("position")
    index = GrayIndex(ordered["code"].to_numpy().view(np.uint64))
    pairs = index.close_pairs(max_distance, equal_bits=2**64 - 2 ** (64 - prefix_bits))
    return groups.build_spanning_edges(ordered["doc_id"].to_numpy(), pairs)
