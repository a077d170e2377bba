"""MinHash document fingerprints and near-duplicate clustering.

Texts that match on a fingerprint band go into the same LSH bucket, where their Jaccard similarity
is computed from the full texts. Large buckets are verified in blocks. Cross-block comparisons run
only for members still outside the bucket's largest cluster, so a very large group of near
duplicates needs a single pass and no connection within a bucket is missed.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.llm import groups
from ratingmill.llm.rows import (
    content_hash,
    materialize,
    text_bytes,
    with_struct_fields,
)
from ratingmill.llm.words import (
    RaggedArray,
    flatten_bytes,
    hash_shingles,
    hash_words,
    mix64,
)
from ratingmill.llm.workers import list_array, apply_text_udf, struct_array
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.sieves import semi_join

SIMILARITY_THRESHOLD = 0.8

# Approximate row and byte limits for each block of a bucket.
BLOCK_ROWS = 1024
_BLOCK_BYTES = 2**22

_SHINGLES_PER_MATMUL = 2048


@dataclass(frozen=True)
class MinHash:
    """A family of permutations. By default, 99.99% of pairs with similarity 0.8 share a band."""

    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5
    seed: int = 0

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the hashed shingles of each ASCII-lowercased text."""
        return hash_shingles(hash_words(flatten_bytes(texts)), self.shingle_words)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return each text's minimum hash under each permutation (a * x + b) mod 2^32, a odd."""
        num_permutations = self.bands * self.band_rows
        random_values = mix64(
            np.arange(1, 2 * num_permutations + 1, dtype=np.uint64) + (self.seed << 32)
        )
        multipliers, offsets = random_values.astype(np.uint32).reshape(
            2, num_permutations
        )
        shingles = self.shingles(texts)
        hashes = shingles.values.astype(np.uint32)
        non_empty = np.flatnonzero(shingles.lengths)
        starts = shingles.bounds[non_empty]
        min_hashes = np.full(
            (len(texts), num_permutations), np.iinfo(np.uint32).max, np.uint32
        )
        permuted = np.empty_like(hashes)
        for i in range(num_permutations):
            np.multiply(hashes, multipliers[i] | 1, out=permuted)
            permuted += offsets[i]
            min_hashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
        return min_hashes

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket keys, hashing every signature band with its index."""
        signatures = self.signatures(texts).reshape(
            len(texts), self.bands, self.band_rows
        )
        keys = np.arange(self.bands, dtype=np.uint64) << 32
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, :, row])
        return list_array(
            np.arange(len(texts) + 1) * self.bands, keys.view(np.int64).ravel()
        )


def with_fingerprints(
    df: DataFrame, columns: Mapping[str, str], minhash: MinHash = MinHash()
) -> DataFrame:
    """Add MinHash fingerprints of the full texts, using four bytes per permutation.

    `columns` maps each output column to its input text column. Existing columns of the same name
    are replaced. Identical texts get the same fingerprint, as do all null or wordless texts.
    """

    def pack_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in minhash.signatures(texts).astype(">u4")]
        )

    def compute_fingerprints(*texts: pa.Array) -> pa.Array:
        return struct_array(**dict(zip(columns, map(pack_signatures, texts))))

    schema = f"struct<{', '.join(f'`{name}`: binary' for name in columns)}>"
    return with_struct_fields(
        df,
        apply_text_udf(
            compute_fingerprints, schema, *map(text_bytes, columns.values())
        ),
    )


def estimate_similarity(left: str, right: str) -> Column:
    """Estimate Jaccard similarity as the fraction of permutations where two fingerprints match."""
    positions = F.sequence(F.lit(1), F.length(left), F.lit(4))
    matches = F.filter(
        positions, lambda pos: F.substring(left, pos, 4) == F.substring(right, pos, 4)
    )
    return F.size(matches) / F.size(positions)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    minhash: MinHash = MinHash(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's doc_id and class_id, the minimum id in its connected component.

    Texts are connected if the Jaccard similarity of their shingle sets is at least `threshold`.
    Null and wordless texts are connected to each other. Rows with the same id are one document,
    connected through any of its texts. A row with a null id adds no edges and has no cluster.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    sketches = materialize(
        texts.select(
            "doc_id",
            content_hash(F.col("text")).alias("address"),
            F.length("text").alias("bytes"),
            apply_text_udf(minhash.buckets, "array<long>", F.col("text")).alias(
                "buckets"
            ),
        )
    )
    deduplicated, duplicate_edges = groups.deduplicate_by_key(sketches.frame, "address")
    members = materialize(
        _bucket_members(deduplicated.frame, block_rows), {"blocks": F.max("blocks")}
    )
    member_ids = members.bounding(members.frame.select("doc_id").distinct())
    candidates = materialize(semi_join(texts, member_ids).distinct())
    intermediates = [sketches, deduplicated, members, candidates]

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        assignments = materialize(tiles)
        by_tile = join_lookup(candidates.frame, assignments, ["doc_id"]).groupBy(
            "bucket", "low", "high"
        )
        edges = materialize(
            by_tile.applyInArrow(
                lambda tile: _verify_tile(tile, minhash, threshold), groups.EDGE_SCHEMA
            )
        )
        intermediates.extend([assignments, edges])
        return edges.frame

    edges = verify_tiles(_tiles_within_blocks(members.frame))
    if (members.metrics["blocks"] or 0) > 1:
        partial_clusters = groups.with_component_id(
            members.frame.filter("blocks > 1"), edges, "class_id"
        )
        edges = edges.unionByName(verify_tiles(_tiles_across_blocks(partial_clusters)))
    doc_ids = sketches.frame.select("doc_id")
    clusters = materialize(
        groups.with_component_id(
            doc_ids, edges.unionByName(duplicate_edges), "class_id"
        )
    )
    for intermediate in intermediates:
        intermediate.release()
    return clusters.frame


def _bucket_members(deduplicated: DataFrame, block_rows: int) -> DataFrame:
    """Return the members of multi-text buckets, deduplicating buckets with identical members."""
    members = deduplicated.select(
        "doc_id", "bytes", F.explode("buckets").alias("bucket")
    )
    num_blocks = F.ceil(
        F.greatest(F.col("size") / block_rows, F.col("bytes") / _BLOCK_BYTES)
    )
    buckets = materialize(
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.sum("bytes").alias("bytes"),
            F.min("doc_id").alias("pivot"),
            F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
        )
        .filter("size > 1")
        .groupBy("size", "bytes", "pivot", "roster")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "pivot", F.least(num_blocks, "size").alias("blocks"))
    )
    return join_lookup(members.drop("bytes"), buckets, ["bucket"], spread_by="doc_id")


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the bucket's minimum id to each to connect them."""
    block_ids_sql = "if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    assignments = members.selectExpr(
        "doc_id", "bucket", f"explode({block_ids_sql}) AS low"
    )
    return assignments.withColumn("high", F.col("low"))


def _tiles_across_blocks(members: DataFrame) -> DataFrame:
    """Build tiles comparing each member outside a bucket's largest cluster with all the others."""
    multi_cluster_buckets = (
        members.groupBy("bucket", "blocks", "class_id")
        .count()
        .groupBy("bucket", "blocks")
        .agg(
            F.max(F.struct("count", "class_id")).alias("largest"),
            F.sum("count").alias("size"),
        )
        .filter("largest.count < size")
        .selectExpr(
            "bucket",
            "largest.class_id AS largest",
            "ceil(blocks * (size - largest.count) / size) AS outside",
            "ceil(blocks * largest.count / size) AS inside",
        )
    )
    return (
        join_lookup(
            members, materialize(multi_cluster_buckets), ["bucket"], spread_by="doc_id"
        )
        .selectExpr(
            "doc_id",
            "bucket",
            """if(class_id = largest, outside + pmod(xxhash64(doc_id), inside),
                  pmod(xxhash64(doc_id), outside)) AS own""",
            "explode(sequence(0, outside + if(class_id = largest, 0, inside) - 1)) AS other",
        )
        .selectExpr(
            "doc_id",
            "bucket",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
        )
        .filter("low < high")
    )


def _verify_tile(tile: pa.Table, minhash: MinHash, threshold: float) -> pa.Table:
    intersection_sizes = _count_shared_shingles(
        minhash.shingles(tile["text"].combine_chunks())
    )
    set_sizes = intersection_sizes.diagonal()
    union_sizes = set_sizes[:, None] + set_sizes - intersection_sizes
    is_similar = (intersection_sizes / np.maximum(union_sizes, 1) >= threshold) | (
        union_sizes == 0
    )
    pairs = [np.nonzero(np.triu(is_similar, 1))]
    return groups.build_spanning_edges(tile["doc_id"].to_numpy(), pairs)


def _count_shared_shingles(shingles: RaggedArray) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts."""
    num_texts = len(shingles.lengths)
    _, shingle_ids = np.unique(shingles.values, return_inverse=True)
    pair_keys = np.sort(shingle_ids * num_texts + shingles.owners)
    shingle_ids, text_indices = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], num_texts
    )
    set_sizes = np.bincount(text_indices, minlength=num_texts)

    # Only shingles that occur in multiple texts get a row in the incidence matrix.
    is_shared = np.bincount(shingle_ids) > 1
    rows = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_indices = text_indices[is_shared[shingle_ids]]
    intersection_sizes = np.zeros((num_texts, num_texts), np.int32)
    for start in range(0, is_shared.sum(), _SHINGLES_PER_MATMUL):
        chunk = slice(*np.searchsorted(rows, [start, start + _SHINGLES_PER_MATMUL]))
        incidence = np.zeros((rows[chunk][-1] - start + 1, num_texts), np.float32)
        incidence[rows[chunk] - start, text_indices[chunk]] = 1
        intersection_sizes += (incidence.T @ incidence).astype(np.int32)
    np.fill_diagonal(intersection_sizes, set_sizes)
    return intersection_sizes
