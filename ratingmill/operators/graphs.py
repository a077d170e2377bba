"""Graph algorithms on edge tables. They run until convergence, with no iteration limit.

Each iteration is written to the shared checkpoint directory, so losing an executor only requires
recomputing part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.operators.joins import RepeatedJoin, join_lookup
from ratingmill.sources.scratch import Sized, Stored, store


def connected_components(edges: DataFrame) -> Sized:
    """Label each node of the edges (a, b) with the smallest node in its connected component.

    Returns node and label, with no row for the smallest node itself. A node's parent is its
    smallest neighbour, if smaller than the node. Each iteration redirects the edge to a node's
    parent to its grandparent, and any other edge to the parents of its endpoints, until only star
    graphs remain. The edge count never grows, and each iteration halves the length of a chain.
    These are the connect, shortcut and alter steps of Liu and Tarjan, "Simple concurrent labeling
    algorithms for connected components" (2019).
    """
    current = _store_edges(edges.withColumn("moved", F.lit(True)))
    while current.metrics["moved"]:
        parents = current.bounding(
            current.frame.groupBy("node").agg(F.min("label").alias("parent"))
        )
        label_parents = parents.bounding(
            parents.frame.selectExpr("node AS label", "parent AS onward")
        )
        joined = join_lookup(current.frame, parents, ["node"], spread_by="label")
        updated = join_lookup(
            joined, label_parents, ["label"], "left", spread_by="node"
        ).selectExpr(
            "if(label = parent, node, parent) AS a",
            "coalesce(onward, label) AS b",
            "label != parent OR onward IS NOT NULL AS moved",
        )
        previous, current = current, _store_edges(updated)
        previous.release()
    return current.bounding(current.frame.drop("moved"))


def k_core_edges(edges: DataFrame, left: str, right: str, k: int) -> DataFrame:
    """Filter the distinct edges of a bipartite graph to those in its k-core.

    The k-core is what remains after repeatedly removing nodes with fewer than k neighbours. Each
    iteration rewrites only the degrees: it scans the edges for newly removed nodes and decrements
    their neighbours' degrees, so `edges` should be cheap to rescan. Whenever half of the edges have
    been removed, the rest are checkpointed and used for later iterations.
    """
    nodes = _store_degrees(
        _to_directed_edges(edges, left, right).withColumn("degree", F.lit(1)), k
    )
    while True:
        nodes = _peel_half(_to_directed_edges(edges, left, right), nodes, k)
        for side_filter, key, other_key in (
            ("on_left", left, right),
            ("NOT on_left", right, left),
        ):
            remaining = nodes.bounding(
                nodes.frame.filter(side_filter).selectExpr(f"node AS {key}")
            )
            edges = join_lookup(
                edges, remaining, [key], "left_semi", spread_by=other_key
            )
        if not nodes.metrics["thin"]:
            return edges
        edges = store(edges).frame


def _to_directed_edges(edges: DataFrame, left: str, right: str) -> DataFrame:
    return edges.selectExpr(
        f"stack(2, true, {left}, {right}, false, {right}, {left}) AS (on_left, node, other)"
    )


def _peel_half(arcs: DataFrame, nodes: Stored, k: int) -> Stored:
    """Remove nodes with degree below k until none remain or at most half of the arcs remain."""
    half_arc_count = (nodes.metrics["arcs"] or 0) / 2
    with RepeatedJoin(arcs, ["on_left", "node"], spread_by="other") as arc_join:
        while nodes.metrics["thin"] and nodes.metrics["arcs"] > half_arc_count:
            pruned = nodes.bounding(
                nodes.frame.filter(f"degree < {k}"), rows=nodes.metrics["thin"]
            )
            decrements = arc_join.to(pruned, "left_semi").selectExpr(
                "NOT on_left", "other", "-1"
            )
            previous = nodes
            nodes = _store_degrees(
                nodes.frame.filter(f"degree >= {k}").union(decrements), k
            )
            previous.release()
    return nodes


def _store_degrees(contributions: DataFrame, k: int) -> Stored:
    # A previously removed node has only decrements, so its sum is negative.
    degrees = contributions.groupBy("on_left", "node").agg(
        F.expr("sum(degree) AS degree")
    )
    metrics = {"thin": F.count_if(F.col("degree") < k), "arcs": F.sum("degree")}
    return store(degrees.filter("degree > 0"), metrics)


def _store_edges(edges: DataFrame) -> Stored:
    """Checkpoint distinct edges, directed from larger endpoint (node) to smaller (label)."""
    canonical_edges = (
        edges.filter("a != b")
        .groupBy(F.expr("greatest(a, b) AS node"), F.expr("least(a, b) AS label"))
        .agg(F.expr("bool_or(moved) AS moved"))
    )
    return store(canonical_edges, {"moved": F.count_if("moved")})
