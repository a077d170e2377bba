import random

import pytest

from ratingmill.llm import search
from tests.builders import INFINITY, NAN, frame
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.samples import with_conflicting_columns


def make_vectors(spark, rows, element_type="long"):
    return with_conflicting_columns(
        frame(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


@pytest.mark.parametrize(
    "tiling", [search.TilingConfig(), search.TilingConfig(2, 7, 10, 3)]
)
def test_top_k_matches_brute_force_with_many_ties(spark, tiling):
    rng = random.Random(0)
    vectors = {vec_id: rng.choices([-1, 0, 1], k=3) for vec_id in range(-5, 75)}
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 15 == 0}
    input_dfs = make_vectors(spark, queries.items()), make_vectors(
        spark, vectors.items()
    )
    assert_rows(
        search.top_k(*input_dfs, 5, tiling=tiling),
        plain.nearest_neighbours(queries, vectors, 5),
    )


def test_invalid_vectors_are_excluded_and_short_vectors_are_zero_padded(spark):
    rows = [(0, [1.0, -0.0001]), (1, [0.5]), (1, [0.5]), (2, []), (3, [0.0, 1.0, 1.0])]
    rows += [(None, [1.0]), (4, None), (5, [1.0, None]), (6, [NAN]), (7, [-INFINITY])]
    float_vectors = make_vectors(spark, rows, "float")
    vectors = float_vectors.withColumn("embedding", search.quantise("embedding", 1024))
    neighbours = search.top_k(vectors.filter("vec_id IN (0, 5)"), vectors)
    assert_rows(neighbours, [(0, 1, 1, 1024 * 512), (0, 2, 2, 0), (0, 3, 3, -1024)])


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    spark,
):
    large_value = 2**30 + 1
    vectors = make_vectors(
        spark, [(0, [large_value]), (1, [large_value]), (2, [2**62])]
    )
    neighbours = search.top_k(vectors.filter("vec_id = 0"), vectors)
    assert_rows(neighbours, [(0, 1, 2, 2**63 - 1), (0, 2, 1, large_value**2)])


def test_top_k_supports_double_scores_and_self_matches(spark):
    vectors = make_vectors(spark, [(0, [0.5]), (1, [0.25])], "double")
    assert_rows(
        search.top_k(vectors, vectors, 1, False), [(0, 1, 0, 0.25), (1, 1, 0, 0.125)]
    )
    assert_rows(search.top_k(vectors, vectors.limit(0)), [])
