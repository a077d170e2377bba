"""Test the operators' code paths for large, skewed data against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ratingmill.operators import graphs, overlap, sieves, spreading
from ratingmill.operators.graphs import connected_components, k_core_edges
from ratingmill.operators.joins import RepeatedJoin, join_lookup, find_new_records
from ratingmill.operators.numbering import add_row_numbers
from ratingmill.operators.ranking import top_per_run
from ratingmill.operators.timeline import Running, with_bucket_index, with_running
from ratingmill.sources.scratch import store
from tests.builders import frame, get_physical_plan
from tests.comparison import assert_rows, assert_same_frames


@pytest.fixture
def draw():
    return random.Random(3)


@pytest.fixture
def skewed(spark):
    keys = (
        ["hot"] * 400
        + [None] * 300
        + ["unknown"] * 200
        + [f"k{n % 50}" for n in range(100)]
    )
    return frame(spark, "id bigint, key string", enumerate(keys))


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("hot", 2), (None, 3), *((f"k{n}", n) for n in range(40))]
    return frame(spark, "key string, value bigint", rows)


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_matches_unsalted_join(skewed, lookup, as_if_huge):
    materialized_lookup = store(lookup)
    with RepeatedJoin(skewed, ["key"], spread_by="id") as repeated_join:
        for how in ("inner", "left", "left_semi", "left_anti"):
            expected_df = skewed.join(lookup, "key", how)
            assert_same_frames(repeated_join.to(materialized_lookup, how), expected_df)
            assert_same_frames(
                join_lookup(skewed, materialized_lookup, ["key"], how), expected_df
            )


def test_repeated_join_shuffles_only_lookup_and_unpersists_on_exit(
    skewed, lookup, as_if_huge
):
    materialized_lookup = store(lookup)
    with RepeatedJoin(skewed, ["key"], spread_by="id") as repeated_join:
        assert (
            largest_partition_share(repeated_join.to(materialized_lookup, "left"))
            < 0.25
        )
        plan_above_cache, cache_scan, _ = get_physical_plan(
            repeated_join.to(materialized_lookup)
        ).partition("InMemoryTableScan")
        assert cache_scan and "SortMergeJoin" in plan_above_cache
        assert "Exchange" not in plan_above_cache and "Sort (" not in plan_above_cache
    assert "InMemoryTableScan" not in get_physical_plan(
        repeated_join.to(materialized_lookup)
    )


def test_salted_join_reduces_skew_from_hot_and_null_keys(skewed, lookup, as_if_huge):
    assert largest_partition_share(skewed.join(lookup, "key", "left")) > 0.5
    assert (
        largest_partition_share(join_lookup(skewed, lookup, ["key"], "left", "id"))
        < 0.25
    )


def test_salted_join_matches_keys_of_different_types(spark, as_if_huge):
    df = spark.range(200).selectExpr("int(7) AS key", "id")
    lookup = frame(spark, "key bigint", [(7,), (2**40,)])
    assert_same_frames(join_lookup(df, lookup, ["key"], "left_semi", "id"), df)


def test_small_lookup_is_broadcast_without_shuffle(skewed, lookup):
    plan = get_physical_plan(join_lookup(skewed, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_find_new_records_without_broadcast(spark, as_if_huge):
    batch_df = frame(spark, "_id string, n bigint", [("a", 1), ("b", 2), ("b", 2)])
    assert_rows(
        find_new_records(batch_df, frame(spark, "_id string", [("a",), ("c",)])),
        [("b", 2)],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, draw, as_if_huge):
    keys = ["", " ", "Z", "a", "￮", "🎮", *(f"{draw.random()}" for _ in range(500))]
    draw.shuffle(keys)
    numbered = add_row_numbers(frame(spark, "key string", zip(keys)), ["key"], "number")
    assert len(numbered.frame.inputFiles()) > 1
    assert_rows(
        numbered.frame, [(key, n) for n, key in enumerate(sorted(keys), start=1)]
    )


def test_repeat_rows_distributes_copies_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(spreading, "COPIES_PER_CHUNK", 10)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    counts = {"hot": 995, "exact": 10, "one": 1, "none": 0}
    df = frame(spark, "key string, n bigint", counts.items())
    repeated_df = spreading.repeat_rows(df, "n", total=sum(counts.values()))
    assert_rows(
        repeated_df,
        [(key, n + 1) for key, count in counts.items() for n in range(count)],
    )
    assert largest_partition_share(repeated_df) < 0.3


def test_running_aggregates_for_skewed_and_unskewed_keys(spark, draw, as_if_huge):
    rows = [(key, draw.randrange(-40, 40), draw.randrange(9)) for key in "ab" * 60]
    rows += [
        ("b", -(2**63), 1),
        ("few", -(2**63), 1),
        ("few", 5, 2),
        ("few", 5, 3),
        ("one", 0, 1),
    ]
    value = F.col("value")
    aggregates = {
        "earlier": Running(F.sum, value),
        "next": Running(F.min, F.col("at"), "later"),
        "all": Running(F.sum, value, "all"),
    }

    def build_expected_row(key, timestamp, row_value):
        timeline = [(t, v) for k, t, v in rows if k == key]
        preceding_values = [v for t, v in timeline if t < timestamp]
        next_timestamp = min((t for t, _ in timeline if t > timestamp), default=None)
        total = sum(v for _, v in timeline)
        return (
            key,
            timestamp,
            row_value,
            sum(preceding_values) if preceding_values else None,
            next_timestamp,
            total,
        )

    df = frame(spark, "key string, at bigint, value bigint", rows)
    assert_rows(
        with_running(df, "key", "at", 3, aggregates),
        [build_expected_row(*r) for r in rows],
    )


@pytest.mark.parametrize("cuts", [[], [5], [2, 5, 5, 8]])
def test_bucket_index_counts_boundaries_at_or_before_value(spark, cuts):
    timestamps = [-(2**63), *range(10), 2**63 - 1]
    bucketed_df = with_bucket_index(
        frame(spark, "at bigint", zip(timestamps)), "at", cuts, "passed"
    )
    assert_rows(
        bucketed_df,
        [(ts, sum(boundary <= ts for boundary in cuts)) for ts in timestamps],
    )


def test_top_per_run_matches_brute_force_ranking(spark, draw):
    num_runs, k = 300, 3
    rows = [
        (n, draw.randrange(20), *sorted(draw.choices(range(num_runs), k=2)))
        for n in range(200)
    ]
    scores_df = frame(spark, "name int, score int, first_run int, last_run int", rows)
    top_df = top_per_run(scores_df, num_runs, [F.desc("score"), "name"], k)
    expected = []
    for run in range(num_runs):
        candidates = sorted(
            (-score, n) for n, score, first, last in rows if first <= run <= last
        )
        expected += [
            (run, rank, name) for rank, (_, name) in enumerate(candidates[:k], start=1)
        ]
    assert_rows(top_df.select("run", "place", "name"), expected)


def get_connected_components(spark, edges):
    components = defaultdict(set)
    labels = connected_components(frame(spark, "a string, b string", edges))
    for node, label in labels.frame.collect():
        components[label] |= {node, label}
    assert all(label == min(component) for label, component in components.items())
    assert labels.rows == sum(len(component) - 1 for component in components.values())
    return sorted(components.values(), key=len)


def test_connected_components_on_long_chain(spark, draw):
    nodes = [f"c{n}" for n in range(121)]
    draw.shuffle(nodes)
    edges = [*pairwise(nodes), ("x", ""), ("", "x"), ("loop", "loop")]
    assert get_connected_components(spark, edges) == [{"", "x"}, set(nodes)]


def test_connected_components_on_star_graph(spark, as_if_huge):
    leaves = {f"{letter}{n}" for letter in "az" for n in range(30)}
    assert get_connected_components(spark, [("hub", leaf) for leaf in leaves]) == [
        {"hub", *leaves}
    ]
    assert get_connected_components(spark, []) == []


def brute_force_k_core(edges, k):
    left_degrees = Counter(a for a, _ in edges)
    right_degrees = Counter(b for _, b in edges)
    remaining_edges = [
        (a, b) for a, b in edges if left_degrees[a] >= k and right_degrees[b] >= k
    ]
    return (
        remaining_edges
        if len(remaining_edges) == len(edges)
        else brute_force_k_core(remaining_edges, k)
    )


def test_k_core_prunes_entire_chain(spark):
    # Both sides of the bipartite graph use the same IDs, and the chain is pruned one node at a time.
    square = [(a, b) for a in "01" for b in "01"]
    chain = [(str(n + step), str(n + 1)) for n in range(1, 5) for step in (0, 1)]
    core = k_core_edges(frame(spark, "a string, b string", square + chain), "a", "b", 2)
    assert_rows(core.select("a", "b"), square)


def test_k_core_with_high_degree_node_matches_brute_force(spark, draw, as_if_huge):
    edges = {("hub", f"m{n}") for n in range(60)}
    edges |= {(f"i{draw.randrange(12)}", f"m{draw.randrange(40)}") for _ in range(70)}
    core = k_core_edges(frame(spark, "a string, b string", edges), "a", "b", 3)
    assert_rows(core.select("a", "b"), brute_force_k_core(list(edges), 3))


def test_k_core_scans_fewer_edges_on_each_pass(spark, monkeypatch):
    square = [(a, b) for a in "01" for b in "01"]
    chain = [(str(n + step), str(n + 1)) for n in range(1, 3) for step in (0, 1)]
    leaves = [("0", f"leaf{n}") for n in range(100)]
    edge_counts = []
    original_peel_half = graphs._peel_half

    def peel_half_spy(edges, nodes, k):
        edge_counts.append(edges.count())
        return original_peel_half(edges, nodes, k)

    monkeypatch.setattr(graphs, "_peel_half", peel_half_spy)
    core = k_core_edges(
        frame(spark, "a string, b string", square + chain + leaves), "a", "b", 2
    )
    assert_rows(core.select("a", "b"), square)
    assert edge_counts == [2 * 108, 2 * 7]


def brute_force_partners(members_by_item, k):
    expected = []
    for item, members in members_by_item.items():
        neighbors = sorted(
            (
                -len(members & other_members) / len(members | other_members),
                other,
                len(members & other_members),
            )
            for other, other_members in members_by_item.items()
            if other != item and len(members & other_members) >= 2
        )
        expected += [
            (item, n + 1, o, shared, -s)
            for n, (s, o, shared) in enumerate(neighbors[:k])
        ]
    return expected


def make_memberships_df(spark, members_by_item):
    rows = [
        (item, member)
        for item, members in members_by_item.items()
        for member in members
    ]
    return frame(spark, "item string, member string", rows + rows[:9])


@pytest.mark.parametrize("mask_bits", [1, 3, 64])
def test_top_similar_items_is_exact_with_high_degree_members(
    spark, draw, monkeypatch, mask_bits
):
    monkeypatch.setattr(overlap, "BASKET_SIZE", 4)
    monkeypatch.setattr(overlap, "MASK_BITS", mask_bits)
    items = [f"i{n}" for n in range(70)]
    members_by_item = defaultdict(set)
    for member, degree in enumerate([70, 60, 40, 25, 12, *[5] * 62, *[3] * 20, 1]):
        for item in draw.sample(items if degree > 5 else items[:35], degree):
            members_by_item[item].add(f"m{member}")
    similar_items_df = overlap.top_similar_items(
        make_memberships_df(spark, members_by_item), 3, min_shared=2
    )
    assert_rows(similar_items_df, brute_force_partners(members_by_item, 3))


def test_candidate_pairs_sharing_only_high_degree_members_are_pruned(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(overlap, "BASKET_SIZE", 20)
    members_by_item = {
        f"i{n}": {f"fan{n // 5}-{i}" for i in range(20)} for n in range(400)
    }
    for member in range(70):
        for item in draw.sample(list(members_by_item), 133):
            members_by_item[item].add(f"busy{member}")
    candidates = store(
        overlap.candidate_pairs(
            make_memberships_df(spark, members_by_item), 3, min_shared=2
        )
    )
    assert candidates.rows < 0.1 * (400 * 399 / 2)
    monkeypatch.setattr(overlap, "candidate_pairs", lambda *_: candidates.frame)
    assert_rows(
        overlap.top_similar_items(None, 3, min_shared=2),
        brute_force_partners(members_by_item, 3),
    )


def test_bloom_filter_keeps_matches_with_few_false_positives_and_no_shuffle(
    spark, as_if_huge
):
    df = spark.range(20_000).selectExpr("id AS value", "string(nullif(id, 1)) AS key")
    keys = store(df.filter("value % 20 = 0").select("key"))
    candidates_df, unmatched_df = sieves.split_by_bloom_filter(df, keys)
    assert "hashpartitioning" not in get_physical_plan(
        candidates_df.union(unmatched_df)
    )
    assert 1000 <= candidates_df.count() < 1500
    assert_same_frames(sieves.semi_join(df, keys), df.filter("value % 20 = 0"))
    assert_same_frames(sieves.anti_join(df, keys), df.filter("value % 20 != 0"))
