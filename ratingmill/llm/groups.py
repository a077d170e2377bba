"""Group documents into connected components, each identified by its minimum doc_id."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.llm.rows import pack_and_join, materialize, unpack_rows
from ratingmill.operators.graphs import connected_components
from ratingmill.operators.joins import join_lookup
from ratingmill.sources.scratch import Stored

EDGE_SCHEMA = "a long, b long"


def deduplicate_by_key(df: DataFrame, key_col: str) -> tuple[Stored, DataFrame]:
    """Return one row per key with its minimum doc_id, and edges (a, b) from duplicates to that id.

    All other columns must be functionally dependent on the key. Rows with a null id are dropped.
    """
    other_aggs = [
        F.first(name).alias(name)
        for name in df.columns
        if name not in (key_col, "doc_id")
    ]
    valid_df = df.filter("doc_id IS NOT NULL")
    deduplicated = materialize(
        valid_df.groupBy(key_col).agg(
            F.min("doc_id").alias("doc_id"),
            (F.count("*") > 1).alias("copied"),
            *other_aggs,
        ),
        {"copied": F.count_if("copied")},
    )
    representatives = deduplicated.bounding(
        deduplicated.frame.filter("copied").select(key_col, F.col("doc_id").alias("b")),
        rows=deduplicated.metrics["copied"],
    )
    members_df = valid_df.select(key_col, F.col("doc_id").alias("a"))
    return deduplicated, join_lookup(
        members_df, representatives, [key_col], spread_by="a"
    ).select("a", "b")


def build_spanning_edges(
    ids: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Reduce row-index pairs to a spanning forest with union-find, at most one edge per id."""
    roots = np.arange(len(ids))
    for left, right in pairs:
        while len(left):
            left, right = roots[left], roots[right]
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    is_non_root = ids != ids[roots]
    return pa.table({"a": ids[is_non_root], "b": ids[roots][is_non_root]})


def with_component_id(df: DataFrame, edges_df: DataFrame, output_col: str) -> DataFrame:
    """Add the minimum doc_id of each row's connected component. Isolated rows use their own id."""
    labels = connected_components(edges_df)
    lookup = labels.bounding(
        labels.frame.selectExpr("node AS doc_id", f"label AS {output_col}")
    )
    return join_lookup(df, lookup, ["doc_id"], "left").withColumn(
        output_col, F.coalesce(output_col, "doc_id")
    )


def keep_group_representatives(
    docs: DataFrame, groups_df: DataFrame, group_col: str
) -> DataFrame:
    """Keep the documents whose doc_id equals their group id.

    `groups_df` holds the doc_id and group id of every row in `docs`. If several rows share a
    representative's id, the one whose text sorts first is kept. Rows with a null id are all kept.
    """
    duplicates = materialize(
        groups_df.filter("doc_id IS NOT NULL")
        .groupBy(
            F.col("doc_id").alias("key"),
            (F.col("doc_id") == F.col(group_col)).alias("first"),
        )
        .count()
        .filter("NOT first OR count > 1"),
        {"repeated": F.count_if("first")},
    )
    result_df = pack_and_join(docs, F.col("doc_id"), duplicates, "left_anti")
    if duplicates.metrics["repeated"]:
        repeated_ids = duplicates.bounding(
            duplicates.frame.filter("first"), duplicates.metrics["repeated"]
        )
        candidates_df = pack_and_join(docs, F.col("doc_id"), repeated_ids, "left_semi")
        min_row = F.min_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
        result_df = result_df.unionByName(candidates_df.groupBy("key").agg(min_row))
    return unpack_rows(result_df)
