"""Exact top-k Jaccard similarity join, where each item is a set of members.

Enumerating a member's item pairs is cheap for most members but infeasible for one that belongs to
most items. Pairs are therefore enumerated only for infrequent members, which gives each item a
similarity threshold (floor): that of its k-th best neighbour so far. Frequent members, however
many, are encoded in per-item bitmasks and generate only the pairs that could reach the threshold.
These are the size, prefix and position filters of Xiao et al., "Top-k set similarity joins"
(2009). No member is dropped and no neighbour is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.operators.joins import join_lookup
from ratingmill.operators.numbering import add_row_numbers
from ratingmill.operators.ranking import top_per_group
from ratingmill.operators.timeline import Running, with_running
from ratingmill.sources.scratch import Sized, store

# A member with more items than this is frequent. This also caps the items collected into one row.
BASKET_SIZE = 256

# Frequent members are packed into bitmask words of this many bits, most frequent first.
MASK_BITS = 64

_TAIL_KEYS = ["word", "tail", "digest"]


def top_similar_items(memberships: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Find the k most similar items for each item, given (item, member) rows.

    Returns item, place, other, shared and similarity. Neighbours share at least `min_shared`
    members, and ties in similarity are broken by ascending key.
    """
    top_k = _rank_by_similarity(
        candidate_pairs(memberships, k, min_shared), k, min_shared
    )
    return top_k.select("item", "place", "other", "shared", "similarity")


def candidate_pairs(memberships: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return candidate pairs (item, other) with size, other_size and the `shared` member count."""
    edges = store(memberships.select("item", "member").distinct()).frame
    item_sizes = edges.groupBy("item").agg(F.expr("count(*) AS size"))
    items = store(
        item_sizes.filter(F.col("size") >= min_shared), {"largest": F.max("size")}
    )
    frequent_counts = (
        edges.groupBy("member").count().filter(F.col("count") > BASKET_SIZE)
    )
    frequent_members = add_row_numbers(
        frequent_counts, [F.desc("count"), "member"], "rank"
    )
    edges = join_lookup(edges, items, ["item"], spread_by="member")
    if not frequent_members.rows or not items.rows:
        return _cooccurring_pairs(edges)

    edges = join_lookup(edges, frequent_members, ["member"], "left", spread_by="item")
    masks = store(
        edges.filter("rank IS NOT NULL")
        .groupBy("item", "size", F.expr(f"(rank - 1) DIV {MASK_BITS} AS word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int((rank - 1) % {MASK_BITS}))) AS mask"))
    )
    tails = _build_tail_masks(masks.frame).filter(F.col("reach") >= min_shared)
    # Among items with the same tail, smaller ones are more similar to any item matching on it.
    # So only the k + 1 smallest can be neighbours, one of which may be the item itself.
    index = store(
        top_per_group(tails, _TAIL_KEYS, ["size", "item"], k + 1).selectExpr(
            *_TAIL_KEYS,
            "bit",
            "busier AS other_busier",
            "item AS other",
            "size AS other_size",
        )
    )
    same_tail_pairs = _with_zero_overlap(
        join_lookup(tails, index, _TAIL_KEYS, spread_by="item")
    )
    seed_pairs = store(
        _add_frequent_member_overlap(
            _cooccurring_pairs(edges.filter("rank IS NULL")).union(same_tail_pairs),
            masks,
        )
    ).frame
    thresholds = _rank_by_similarity(seed_pairs, k, min_shared).filter(
        F.col("place") == k
    )
    probes = join_lookup(
        tails,
        thresholds.selectExpr("item", "similarity AS floor"),
        ["item"],
        "left",
        spread_by="tail",
    ).fillna({"floor": 0.0})
    extra_pairs = _with_zero_overlap(
        _find_candidate_pairs(probes, index, items.metrics["largest"], min_shared)
    )
    return _deduplicate_pairs(
        seed_pairs.union(_add_frequent_member_overlap(extra_pairs, masks))
    )


def _rank_by_similarity(pairs: DataFrame, k: int, min_shared: int) -> DataFrame:
    symmetric_pairs = pairs.filter(F.col("shared") >= min_shared).selectExpr(
        "stack(2, item, other, other, item) AS (item, other)",
        "shared",
        "shared / (size + other_size - shared) AS similarity",
    )
    return top_per_group(symmetric_pairs, ["item"], [F.desc("similarity"), "other"], k)


def _cooccurring_pairs(edges: DataFrame) -> DataFrame:
    """Count the shared members of each co-occurring item pair, with the smaller item first."""
    return (
        edges.groupBy("member")
        .agg(F.expr("sort_array(collect_list(struct(size, item))) AS basket"))
        .selectExpr("basket", "posexplode(basket) AS (position, b)")
        .selectExpr("explode(slice(basket, 1, position)) AS a", "b")
        .groupBy(
            "a.item",
            "a.size",
            F.expr("b.item AS other"),
            F.expr("b.size AS other_size"),
        )
        .agg(F.expr("count(*) AS shared"))
    )


def _with_zero_overlap(pairs: DataFrame) -> DataFrame:
    """Convert pairs to the output format of `_cooccurring_pairs`, with `shared` set to 0."""
    items = "struct(size, item), struct(other_size AS size, other AS item)"
    return (
        pairs.filter("item != other")
        .selectExpr(f"least({items}) AS a", f"greatest({items}) AS b")
        .selectExpr(
            "a.item",
            "a.size",
            "b.item AS other",
            "b.size AS other_size",
            "0L AS shared",
        )
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the highest `shared` count, since the others may be partial."""
    return pairs.groupBy("item", "size", "other", "other_size").agg(
        F.expr("max(shared) AS shared")
    )


def _add_frequent_member_overlap(pairs: DataFrame, masks: Sized) -> DataFrame:
    """Deduplicate pairs and add the number of frequent members in common to `shared`."""
    item_masks = masks.bounding(masks.frame.drop("size"))
    other_masks = masks.bounding(
        masks.frame.selectExpr("item AS other", "word", "mask AS other_mask")
    )
    with_masks = join_lookup(
        store(_deduplicate_pairs(pairs)).frame,
        item_masks,
        ["item"],
        "left",
        spread_by="other",
    )
    return (
        join_lookup(
            with_masks, other_masks, ["other", "word"], "left", spread_by="item"
        )
        .groupBy("item", "size", "other", "other_size")
        .agg(
            F.expr(
                "max(shared) + coalesce(sum(bit_count(mask & other_mask)), 0) AS shared"
            )
        )
    )


def _build_tail_masks(masks: DataFrame) -> DataFrame:
    """For each frequent member of an item, encode the item's members that are at least as frequent.

    `tail` is their bitmask within the member's own word. `busier` counts those in earlier words,
    and `digest` is a hash of those words. The total count, `reach`, is an upper bound on the
    overlap with any item whose least frequent shared member is this one.
    """
    prefix_aggregates = {
        "busier": Running(F.sum, F.bit_count("mask").cast("long")),
        "digest": Running(F.bit_xor, F.xxhash64("word", "mask")),
    }
    return (
        with_running(masks, "item", "word", 10, prefix_aggregates)
        .fillna(0, list(prefix_aggregates))
        .selectExpr(
            "*", "explode(filter(sequence(0, 63), bit -> getbit(mask, bit) = 1)) AS bit"
        )
        .selectExpr("*", "mask & shiftrightunsigned(-1L, 63 - bit) AS tail")
        .selectExpr("*", "busier + bit_count(tail) AS reach")
    )


def _find_candidate_pairs(
    probes: DataFrame, index: Sized, largest: int, min_shared: int
) -> DataFrame:
    """Find items that share a frequent member with a probe and could reach its threshold."""
    min_size = "greatest(floor * size - 1, 1)"
    max_size = f"least(try_divide(reach, floor) + reach - size + 1, {largest})"
    banded_probes = probes.filter("reach / size >= floor").selectExpr(
        "*", f"explode(sequence(int(log2({min_size})), int(log2({max_size})))) AS band"
    )
    index_df = index.frame.drop("digest").withColumnRenamed("tail", "other_tail")
    banded_index = index.bounding(
        index_df.selectExpr("*", "int(log2(other_size)) AS band")
    )
    return (
        join_lookup(
            banded_probes, banded_index, ["word", "bit", "band"], spread_by="item"
        )
        .selectExpr(
            "*", "bit_count(tail & other_tail) + least(busier, other_busier) AS most"
        )
        .filter(f"most >= {min_shared} AND most / (size + other_size - most) >= floor")
    )
