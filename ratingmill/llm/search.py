"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards, both of bounded size. A task takes
one block and one shard, multiplies them tile by tile, and keeps each query's top k by partial
selection. The per-shard results are then merged by tree aggregation. Nothing is broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ratingmill.llm.rows import materialize
from ratingmill.llm.words import lengths_to_offsets
from ratingmill.llm.workers import list_array, distribute_package, struct_array
from ratingmill.operators.spreading import shuffle_partitions
from ratingmill.sources.scratch import Stored

_MAX_LONG = 2**63 - 1
_MIN_SHARD_ROWS = 1024


@dataclass(frozen=True)
class TilingConfig:
    """Block, shard and tile sizes, and the merge fan-in. These settings never affect the result."""

    block_rows: int = 16_384
    shard_rows: int = 16_384
    tile_scores: int = 2**20
    lists_per_merge: int = 16


def quantise(column: str, scale: int) -> Column:
    """Quantise each component x to floor(scale * x). Null or non-finite components become null."""
    return F.transform(
        column, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to k best candidates per query as query_id, rank (from 1), vec_id and score.

    Both inputs have `vec_id` and `embedding`. Ties go to the smaller id, and `exclude_self` skips
    the candidate with the query's own id. Integer vectors get exact scores, clamped to the range of
    a long; others are scored as doubles. Shorter vectors are zero-padded. Rows with a null id, a
    null vector, or a null or non-finite component are dropped. Rows that share an id are
    deduplicated, keeping the lexicographically greatest vector.
    """
    spark = queries.sparkSession
    distribute_package(spark)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "long" if is_integral else "double"
    query_vectors = _prepare_vectors(queries, element_type)
    candidate_vectors = _prepare_vectors(candidates, element_type)
    num_blocks = math.ceil(query_vectors.rows / tiling.block_rows) or 1
    num_shards = max(
        math.ceil(candidate_vectors.rows / tiling.shard_rows),
        min(
            shuffle_partitions(spark) // num_blocks,
            candidate_vectors.rows // _MIN_SHARD_ROWS,
        ),
        1,
    )

    top_k_df = (
        _partition_and_replicate(
            query_vectors.frame, "block", num_blocks, "shard", num_shards
        )
        .cogroup(
            _partition_and_replicate(
                candidate_vectors.frame, "shard", num_shards, "block", num_blocks
            )
        )
        .applyInArrow(
            lambda block, shard: _search_shard(
                block, shard, k, exclude_self, tiling.tile_scores
            ),
            f"query_id long, shard long, best array<struct<loss: {element_type}, vec_id: long>>",
        )
    )
    merged_top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / tiling.lists_per_merge)
        top_k_df = top_k_df.groupBy(
            "query_id", (F.col("shard") % num_shards).alias("shard")
        ).agg(merged_top_k)
    return top_k_df.select("query_id", F.posexplode(F.sort_array("best"))).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.loss AS score"
    )


def _is_finite(component: Column) -> Column:
    return F.coalesce(F.abs(component.cast("double")) < math.inf, F.lit(False))


def _prepare_vectors(vectors: DataFrame, element_type: str) -> Stored:
    return materialize(
        vectors.filter(F.col("vec_id").isNotNull() & F.forall("embedding", _is_finite))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.max(F.col("embedding").cast(f"array<{element_type}>")).alias("embedding")
        )
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition vectors by id and replicate each one for every partition of the other side."""
    return vectors.selectExpr(
        "vec_id",
        "embedding",
        f"pmod(xxhash64(vec_id), {num_partitions}) AS {partition_col}",
        f"explode(sequence(0L, {num_replicas - 1}L)) AS {replica_col}",
    ).groupBy("block", "shard")


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool, tile_scores: int
) -> pa.Table:
    """For each query in a block, find the shard's k candidates with the lowest loss (negated score)."""
    if not block.num_rows or not shard.num_rows:
        return pa.table({})
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block)
    candidates = _to_matrix(shard)
    dim = min(queries.shape[1], candidates.shape[1])
    tile_results = []
    tile_rows = max(tile_scores // len(candidate_ids), 1)
    for start in range(0, len(queries), tile_rows):
        losses = -_inner_products(
            queries[start : start + tile_rows, :dim], candidates[:, :dim]
        )
        is_eligible = (query_ids[start : start + tile_rows, None] != candidate_ids) | (
            not exclude_self
        )
        is_top_k = _top_k_mask(losses, is_eligible, k)
        matches = struct_array(
            loss=losses[is_top_k], vec_id=candidate_ids[np.nonzero(is_top_k)[1]]
        )
        tile_results.append(list_array(lengths_to_offsets(is_top_k.sum(1)), matches))
    return pa.table(
        {
            "query_id": query_ids,
            "shard": block["shard"],
            "best": pa.chunked_array(tile_results),
        }
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), components.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = components
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use the faster float64 path when it is exact."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if left.dtype.kind == "f":
        return np.nan_to_num(left_float @ right_float.T)
    if np.abs(left_float).sum(1).max() * np.abs(right_float).max(initial=0) < 2**52:
        return (left_float @ right_float.T).astype(np.int64)
    exact_products = left.astype(object) @ right.T.astype(object)
    return exact_products.clip(-_MAX_LONG, _MAX_LONG).astype(np.int64)


def _top_k_mask(losses: np.ndarray, is_eligible: np.ndarray, k: int) -> np.ndarray:
    """Mark each row's k lowest eligible losses without sorting, breaking ties by lowest index."""
    kth = min(k, losses.shape[1]) - 1
    cutoff = np.partition(np.where(is_eligible, losses, losses.max()), kth, axis=1)[
        :, [kth]
    ]
    is_below = is_eligible & (losses < cutoff)
    is_tied = is_eligible & (losses == cutoff)
    return is_below | (
        is_tied & (is_tied.cumsum(1) <= k - is_below.sum(1, keepdims=True))
    )
